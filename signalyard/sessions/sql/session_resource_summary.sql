SELECT session_id, resource_type, count(*) AS readings, min(cpu) AS min_cpu, max(cpu) AS max_cpu, avg(cpu) AS avg_cpu,
    min(memory) AS min_memory, max(memory) AS max_memory, avg(memory) AS avg_memory,
    coalesce(sum(memory_used_mb), 0)::BIGINT AS total_memory_used_mb,
    coalesce(sum(disk_used_mb), 0)::BIGINT AS total_disk_used_mb
FROM (
    SELECT *, if(isnan(cpu_usage_percent), NULL, cpu_usage_percent) AS cpu,
        if(isnan(memory_usage_percent), NULL, memory_usage_percent) AS memory
    FROM {{readings}} WHERE time_generated > {{as_of}} - INTERVAL 24 HOUR
) GROUP BY ALL
