SELECT computer, log_type, severity, count(*) AS records, max(time_generated) AS last_seen
FROM (
    SELECT computer, log_type, severity, time_generated FROM {{service_events}}
    UNION ALL SELECT computer, 'query_execution', '', time_generated FROM {{report: QueryExecutionReport}}
    UNION ALL SELECT computer, 'query_start', '', time_generated FROM {{report: QueryStartReport}}
    UNION ALL SELECT computer, 'system_counters', '', time_generated FROM {{report: SystemCounterAggregationReport}}
) WHERE time_generated >= {{as_of}} - INTERVAL 1 HOUR GROUP BY ALL
