WITH chosen AS (
    SELECT session_id, workspace_id,
        row_number() OVER (PARTITION BY workspace_id ORDER BY submitted DESC NULLS LAST, session_id)::INT
            AS recency_rank,
        app_id AS application_id, submitted AS submission_time
    FROM {{sessions}} WHERE (submitted < {{as_of}} - INTERVAL 6 HOUR) IS NOT TRUE QUALIFY recency_rank <= 10
), last_logs AS (
    SELECT * FROM session_logs WHERE log_type IN ('driver', 'executor')
    QUALIFY row_number() OVER (PARTITION BY session_id, log_type ORDER BY fetched_at DESC, log_id DESC) = 1
), lines AS (
    SELECT session_id, count(*) AS n FROM {{log_lines: last_logs}}
    WHERE place > line_count - 500 AND {{strip: line}} <> '' GROUP BY ALL
), metrics AS (SELECT object_id AS application_id, count(*) AS n FROM {{history_entries}} GROUP BY ALL)
SELECT chosen.*, coalesce(lines.n, 0) AS log_lines, coalesce(metrics.n, 0) AS metric_records
FROM chosen LEFT JOIN lines USING (session_id) LEFT JOIN metrics USING (application_id)
