-- The polled sessions within their lookback, with their sizing.
SELECT s.fetched_at AS collected_at, s.workspace_id, s.item_id, s.session_id, s.app_id AS application_id,
    s.session_name AS application_name, s.session_state, s.submitted AS submission_time, s.kind, s.spark_version,
    try_cast({{integer: d.doc | driverCores}} AS INT) AS driver_cores, {{text: d.doc | driverMemory}} AS driver_memory,
    try_cast({{integer: d.doc | executorCores}} AS INT) AS executor_cores,
    {{text: d.doc | executorMemory}} AS executor_memory,
    try_cast({{integer: d.doc | numExecutors}} AS INT) AS executor_count,
    {{integer: d.doc | duration}} AS duration_ms, coalesce(s.tags, '{}') AS tags
FROM (SELECT *, {{time: submission_time}} AS submitted FROM {{raw: livy_sessions}}) s
LEFT JOIN {{responses: session_detail}} d ON d.object_id = s.session_id
WHERE (s.submitted < s.fetched_at - INTERVAL 24 HOUR) IS NOT TRUE
