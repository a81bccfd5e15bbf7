SELECT coalesce(nullif(workspace_id, ''), caller_workspace_id) AS workspace_id, coalesce(activity, '') AS activity,
    count(*) AS event_count, count(*) FILTER (NOT is_success) AS failed_events,
    count(DISTINCT translate(user_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS user_count,
    max(created) AS last_activity
FROM (SELECT * FROM {{events}} QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at) = 1)
GROUP BY 1, 2
