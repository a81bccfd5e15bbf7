WITH RECURSIVE logs AS (
    SELECT workspace_id, log_id, coalesce(strlen(log_text), 0) AS size,
        row_number() OVER (PARTITION BY workspace_id ORDER BY log_id) AS place
    FROM session_logs
), packed AS (
    SELECT *, 1 AS batch_number, size AS fill FROM logs WHERE place = 1
    UNION ALL
    SELECT l.*, p.batch_number + (p.fill + l.size > 1000000)::INT, if(p.fill + l.size > 1000000, 0, p.fill) + l.size
    FROM packed p JOIN logs l ON l.workspace_id = p.workspace_id AND l.place = p.place + 1
)
SELECT workspace_id, batch_number, count(*)::INT AS records, sum(size)::BIGINT AS batch_bytes,
    min(log_id) AS first_log_id, max(log_id) AS last_log_id, batch_bytes > 1000000 AS oversize
FROM packed GROUP BY 1, 2
