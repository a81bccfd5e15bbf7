SELECT gateway_id, avg(avg_value) FILTER (counter_name = 'SystemCPUPercent') AS avg_cpu_percent,
    avg(avg_value) FILTER (counter_name = 'SystemMEMUsedPercent') AS avg_memory_percent
FROM {{counters}}
WHERE counter_name IN ('SystemCPUPercent', 'SystemMEMUsedPercent') AND time_generated >= {{as_of}} - INTERVAL 24 HOUR
GROUP BY ALL
