SELECT capacity_id, count(*) AS enabled_records, count(DISTINCT workload_name) AS enabled_workloads,
    bool_or(workload_name = 'Dataflows') AS dataflows_enabled
FROM {{workloads}} WHERE workload_state = 'Enabled' GROUP BY ALL
