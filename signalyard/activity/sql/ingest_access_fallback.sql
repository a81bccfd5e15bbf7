SELECT workspace_id, {{as_of}} AS time_generated,
    'workspace-access-' || workspace_id || '-' || epoch({{as_of}})::BIGINT AS activity_id,
    coalesce(display_name, 'Unknown') AS workspace_name, 'WorkspaceAccess' AS activity,
    'WorkspaceViewed' AS operation_name, 'ServicePrincipal' AS user_id
FROM workspace_snapshots WHERE http_status = 200
QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY fetched_at DESC, endpoint <> 'admin') = 1
