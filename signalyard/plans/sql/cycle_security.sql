WITH admins AS (
    SELECT workspace_id, principal_id FROM {{raw: role_assignments}}
    WHERE role_name = 'Admin' AND assignment_type IN ('Workspace', 'Item', 'Capacity')
        AND fetched_at > {{as_of}} - INTERVAL 7 DAY
), recent AS (
    SELECT coalesce(nullif(workspace_id, ''), caller_workspace_id) AS workspace_id, event_id,
        activity = 'CreateNotebook' AND user_id IN (SELECT principal_id FROM admins) AS is_admin_notebook
    FROM {{events}} WHERE is_recent AND created > {{as_of}} - INTERVAL 24 HOUR
), latest AS (
    SELECT workspace_id, time_generated AS last_polled, workspace_name, access_point_enabled
    FROM {{ingest_workspace_config}} QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY last_polled DESC) = 1
)
SELECT *, (SELECT count(DISTINCT principal_id) FROM admins WHERE workspace_id = w.workspace_id) AS admins,
    (SELECT count(DISTINCT event_id) FROM recent WHERE workspace_id = w.workspace_id) AS event_count,
    (SELECT count(DISTINCT event_id) FROM recent WHERE workspace_id = w.workspace_id AND is_admin_notebook)
        AS admin_notebooks
FROM latest w
