SELECT capacity_id, workload_name, max_memory_percentage, fetched_at AS last_seen
FROM {{workloads}} WHERE max_memory_percentage > 50
QUALIFY 1 = row_number() OVER (
    PARTITION BY capacity_id, workload_name ORDER BY fetched_at DESC, poll_id DESC, place DESC
)
