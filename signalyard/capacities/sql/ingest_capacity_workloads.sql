SELECT fetched_at AS time_generated, capacity_id, name AS workload_name, workload_state, max_memory_percentage
FROM {{workloads}}
