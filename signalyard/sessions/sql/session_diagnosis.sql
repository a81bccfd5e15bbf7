WITH chosen AS (
    SELECT session_id, workspace_id, session_state,
        coalesce(nullif(app_id, ''), nullif(application_id, ''), nullif(spark_application_id, '')) AS application_id
    FROM {{sessions}}
), last_logs AS (
    SELECT * FROM session_logs WHERE lower(log_type) IN ('driver', 'executor', 'livy')
    QUALIFY row_number() OVER (PARTITION BY session_id, lower(log_type) ORDER BY fetched_at DESC, log_id DESC) = 1
), lines AS (
    SELECT session_id, count(*) FILTER ({{strip: line}} <> '') AS filled,
        count(*) FILTER (line LIKE '%ERROR%') AS errors
    FROM {{log_lines: last_logs}} WHERE place > line_count - 1000 GROUP BY ALL
), metrics AS (
    SELECT object_id AS application_id, max({{integer: e | duration}}) FILTER (category = 'Application') AS duration_ms,
        count(*) FILTER (category = 'Executor') AS executors, count(*) FILTER (category = 'Job') AS jobs,
        count(*) FILTER (category = 'Job' AND {{text: e | status}} = 'FAILED') AS failed
    FROM {{history_entries}} GROUP BY ALL
)
SELECT chosen.*, coalesce(filled, 0) AS log_lines, coalesce(errors, 0) AS error_lines, duration_ms,
    coalesce(executors, 0) AS executors, coalesce(jobs, 0) AS jobs, coalesce(failed, 0) AS failed_jobs
FROM chosen LEFT JOIN lines USING (session_id) LEFT JOIN metrics USING (application_id)
