SELECT workspace_id, time_generated::DATE AS usage_date, count(DISTINCT application_id) AS applications,
    count(*) AS readings, count(*) FILTER (tasks_active = 0) AS idle_readings,
    1 - sum(memory_used_mb) FILTER (memory_total_mb > 0)
        / sum(memory_total_mb) FILTER (memory_total_mb > 0 AND memory_used_mb IS NOT NULL) AS unused_memory_share
FROM {{readings}} WHERE resource_type = 'executor' GROUP BY ALL
