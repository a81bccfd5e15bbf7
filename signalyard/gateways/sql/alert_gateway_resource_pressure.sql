SELECT gateway_id, alert_name, time_bucket(width, start_time) AS window_start,
    time_bucket(width, start_time) + width AS window_end, count(*) AS readings, min(avg_value) AS lowest_value
FROM {{counters}} JOIN (
    VALUES ('SystemCPUPercent', 'cpu', INTERVAL 10 MINUTE, 80),
        ('SystemMEMUsedPercent', 'memory', INTERVAL 5 MINUTE, 90)
) rules (counter_name, alert_name, width, high) USING (counter_name)
WHERE avg_value IS NOT NULL AND start_time IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING bool_and(avg_value > high)
