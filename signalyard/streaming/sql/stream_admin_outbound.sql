WITH calls AS (
    SELECT * FROM {{log_lines: {{raw: session_logs}}}} WHERE line ILIKE '%outbound%' OR line ILIKE '%googleapis.com%'
), pairs AS (
    SELECT user_id, workspace_id, created, item_name, c.fetched_at AS called, session_id, line
    FROM {{events}} e JOIN calls c USING (workspace_id)
    WHERE activity = 'CreateNotebook' AND c.fetched_at > created AND c.fetched_at < created + INTERVAL 4 HOUR
)
SELECT DISTINCT user_id, workspace_id, workspace_name, created AS notebook_created, item_name, called AS network_call,
    session_id, {{strip: line}} AS log_message, 'High' AS alert_severity
FROM pairs JOIN {{snapshots}} USING (workspace_id)
WHERE access_point_enabled AND time_generated > called - INTERVAL 7 DAY AND time_generated < created + INTERVAL 1 DAY
    AND EXISTS (
        SELECT 1 FROM {{raw: role_assignments}} g WHERE role_name = 'Admin' AND principal_id = user_id
            AND g.fetched_at > called - INTERVAL 7 DAY AND g.fetched_at < created + INTERVAL 1 DAY
    )
