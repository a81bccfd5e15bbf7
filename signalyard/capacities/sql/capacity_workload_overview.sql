SELECT capacity_id, workload_name, fetched_at AS time_generated, workload_state, max_memory_percentage
FROM {{workloads}} WHERE fetched_at > {{as_of}} - INTERVAL 24 HOUR
QUALIFY 1 = row_number() OVER (
    PARTITION BY capacity_id, workload_name ORDER BY fetched_at DESC, poll_id DESC, place DESC
)
