SELECT gateway_id, window_start, window_end, count(*) AS timed_queries, avg(execution_ms) AS avg_duration_ms
FROM {{windowed_executions}} WHERE execution_ms IS NOT NULL GROUP BY ALL HAVING avg_duration_ms > 30000
