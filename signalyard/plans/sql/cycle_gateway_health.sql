SELECT computer, time_generated::DATE AS report_date, count(*) FILTER (log_type = 'query_start') AS query_starts,
    count(*) FILTER (log_type = 'query_execution') AS executions, count(*) FILTER (NOT success) AS failed_queries,
    avg(execution_ms) AS avg_duration_ms,
    avg(avg_value) FILTER (counter_name = 'SystemCPUPercent') AS avg_cpu_percent,
    avg(avg_value) FILTER (counter_name = 'SystemMEMUsedPercent') AS avg_memory_percent,
    count(*) FILTER (event_level IN (1, 2)) AS service_errors
FROM (
    FROM {{executions}} UNION ALL BY NAME FROM {{counters}} UNION ALL BY NAME FROM {{service_events}}
    UNION ALL BY NAME SELECT time_generated, computer, 'query_start' AS log_type FROM {{report: QueryStartReport}}
) GROUP BY ALL
