SELECT coalesce(created, fetched_at) AS time_generated,
    coalesce(nullif(workspace_id, ''), caller_workspace_id) AS workspace_id, event_id AS activity_id, user_id,
    user_key, activity, operation_name, is_success, request_id, workload, client_ip, organization_id,
    created AS creation_time, item_name, coalesce(nullif(work_space_name, ''), workspace_name) AS workspace_name,
    item_type, object_id, artifact_id, artifact_name, capacity_id, capacity_name
FROM {{events}} WHERE is_recent IS NOT FALSE
