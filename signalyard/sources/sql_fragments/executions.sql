-- The query execution reports.
SELECT time_generated, computer, f[1] AS query_tracking_id, f[2] AS gateway_id, f[3] AS data_source, f[4] AS query_type,
    {{number: f[5] | INT | '[+-]?\d+'}} AS execution_ms, {{number: f[6] | INT | '[+-]?\d+'}} AS processing_ms,
    CASE WHEN lower(trim(f[7], ' ')) IN ('true', '1') THEN true
        WHEN lower(trim(f[7], ' ')) IN ('false', '0') THEN false END AS success,
    f[8] AS error_message, {{time: f[9]}} AS end_time, 'query_execution' AS log_type
FROM {{report: QueryExecutionReport}}
