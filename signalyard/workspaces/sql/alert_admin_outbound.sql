WITH open_workspaces AS (
    SELECT DISTINCT workspace_id, workspace_name FROM {{snapshots}}
    WHERE access_point_enabled AND time_generated > {{as_of}} - INTERVAL 7 DAY
), admins AS (
    SELECT principal_id FROM {{raw: role_assignments}}
    WHERE role_name = 'Admin' AND fetched_at > {{as_of}} - INTERVAL 7 DAY
), calls AS (
    SELECT * FROM {{log_lines: {{raw: session_logs}}}}
    WHERE (line ILIKE '%outbound%' OR line ILIKE '%googleapis.com%') AND fetched_at > {{as_of}} - INTERVAL 24 HOUR
)
SELECT DISTINCT user_id, workspace_id, o.workspace_name, created AS notebook_created, item_name,
    c.fetched_at AS network_call, session_id, {{strip: line}} AS log_message, 'High' AS alert_severity
FROM {{events}} e JOIN open_workspaces o USING (workspace_id) JOIN calls c USING (workspace_id)
WHERE activity = 'CreateNotebook' AND user_id IN (FROM admins) AND created > {{as_of}} - INTERVAL 24 HOUR
    AND c.fetched_at > created AND c.fetched_at < created + INTERVAL 4 HOUR
