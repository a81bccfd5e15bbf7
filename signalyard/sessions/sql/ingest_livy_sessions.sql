WITH polls AS (
    SELECT *, {{time: submission_time}} AS submitted,
        {{time: coalesce(nullif(created_at, ''), created_time)}} AS created,
        {{time: coalesce(nullif(last_updated_at, ''), nullif(last_updated_time, ''), nullif(created_at, ''),
            created_time)}} AS updated
    FROM {{raw: livy_sessions}}
)
SELECT coalesce(updated, created, s.fetched_at) AS time_generated, s.workspace_id, session_id,
    coalesce(nullif(app_id, ''), nullif(application_id, ''), spark_application_id) AS application_id,
    if(s.item_id IS NULL, 'Workspace', i.item_type) AS item_type, coalesce(s.item_id, s.workspace_id) AS item_id,
    if(s.item_id IS NULL, s.workspace_id, i.display_name) AS item_name, owner_id, proxy_user, kind, session_state,
    driver_log_url, coalesce(nullif(s.spark_ui_url, ''), app_info.spark_ui_url) AS spark_ui_url,
    coalesce(nullif(log_tail, []), nullif(logs, [])) AS log_lines, created AS created_time, updated AS last_updated_time
FROM polls s LEFT JOIN workspace_items i ON i.item_id = s.item_id
WHERE (if(s.item_id IS NULL, submitted, created) < s.fetched_at - INTERVAL 24 HOUR) IS NOT TRUE
