WITH calls AS (
    SELECT log_id, workspace_id, session_id, fetched_at AS network_call, count(*)::INT AS outbound_lines
    FROM {{log_lines: {{distinct: session_logs}}}}
    WHERE line ILIKE '%outbound%' OR line ILIKE '%googleapis.com%' GROUP BY ALL
)
SELECT DISTINCT event_id, log_id, workspace_id, user_id, created AS notebook_created, session_id, network_call,
    outbound_lines
FROM {{events}} JOIN calls USING (workspace_id)
WHERE activity = 'CreateNotebook' AND is_recent AND network_call > created AND network_call < created + INTERVAL 4 HOUR
