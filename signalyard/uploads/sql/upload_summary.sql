WITH lines AS (
    SELECT workspace_id, strlen(line) AS size,
        ((row_number() OVER (PARTITION BY workspace_id ORDER BY log_id, place) - 1) // 1000 + 1)::INT AS chunk
    FROM {{log_lines: {{distinct: session_logs}}}} WHERE line <> ''
), chunks AS (SELECT workspace_id, chunk, count(*) AS n, sum(size) > 1000000 AS failed FROM lines GROUP BY ALL),
totals AS (
    SELECT workspace_id, coalesce(sum(n), 0)::BIGINT AS total_count,
        coalesce(sum(n) FILTER (NOT failed), 0)::BIGINT AS ingested_count,
        coalesce(list(chunk ORDER BY chunk) FILTER (failed), []) AS failed_chunks
    FROM (SELECT DISTINCT workspace_id FROM session_logs) LEFT JOIN chunks USING (workspace_id) GROUP BY ALL
)
SELECT workspace_id,
    CASE WHEN total_count = 0 THEN 'skipped' WHEN failed_chunks = [] THEN 'completed' ELSE 'partial' END AS status,
    total_count, ingested_count, total_count - ingested_count AS failed_count,
    ((20000 * ingested_count + total_count) // nullif(2 * total_count, 0)) / 100 AS success_rate, failed_chunks
FROM totals
