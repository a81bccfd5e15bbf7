WITH peaks AS (
    SELECT workspace_id, if(isnan(cpu_usage_percent), NULL, cpu_usage_percent) AS cpu,
        if(isnan(memory_usage_percent), NULL, memory_usage_percent) AS memory,
        greatest(cpu, memory, if(disk_total_mb > 0, 100.0::DOUBLE * disk_used_mb / disk_total_mb, NULL)) AS peak
    FROM {{readings}} WHERE time_generated > {{as_of}} - INTERVAL 24 HOUR
)
SELECT workspace_id, CASE WHEN cpu = peak THEN 'cpu' WHEN memory = peak THEN 'memory' ELSE 'disk' END
    AS bottleneck_type, count(*) AS readings, avg(peak / 100) AS avg_severity
FROM peaks WHERE peak > 80 GROUP BY ALL
