-- The system counter reports.
SELECT time_generated, computer, f[1] AS gateway_id, f[2] AS counter_name,
    v[1] AS max_value, v[2] AS min_value, v[3] AS avg_value,
    {{time: f[6]}} AS start_time, {{time: f[7]}} AS end_time, 'system_counters' AS log_type
FROM (
    SELECT *, list_transform(f[3:5], lambda x: {{number: x | DOUBLE | '[+-]?(\d+\.?\d*|\.\d+)'}}) AS v
    FROM {{report: SystemCounterAggregationReport}}
)
