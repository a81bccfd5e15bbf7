SELECT workload_name, coalesce(workload_state, '') AS workload_state, count(*) AS observations,
    count(DISTINCT capacity_id) AS capacities
FROM {{workloads}} WHERE fetched_at > {{as_of}} - INTERVAL 24 HOUR GROUP BY 1, 2
