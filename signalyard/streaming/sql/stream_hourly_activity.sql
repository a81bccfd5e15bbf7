SELECT coalesce(workspace_id, '') AS workspace_id, date_trunc('hour', created) AS hour_start,
    count(DISTINCT event_id) AS event_count, count(DISTINCT event_id) FILTER (NOT is_success) AS failed_events
FROM {{events}} WHERE is_recent GROUP BY 1, 2
