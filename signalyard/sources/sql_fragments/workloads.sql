-- One row per workload of each capacity poll.
SELECT poll_id, capacity_id, fetched_at, place, w.name, coalesce(w.name, '') AS workload_name,
    w.state AS workload_state, w.max_memory_percentage
FROM (SELECT *, unnest(workloads) AS w, generate_subscripts(workloads, 1) AS place FROM {{raw: capacity_polls}})
WHERE w IS NOT NULL
