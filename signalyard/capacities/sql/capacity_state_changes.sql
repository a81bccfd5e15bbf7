WITH once AS (
    SELECT * FROM {{workloads}} QUALIFY row_number() OVER (PARTITION BY poll_id, workload_name ORDER BY place DESC) = 1
)
SELECT poll_id, workload_name, capacity_id, fetched_at AS changed_at, lag(workload_state) OVER w AS previous_state,
    workload_state, (workload_name = 'Dataflows' AND workload_state = 'Disabled') IS TRUE AS is_alert
FROM once
WINDOW w AS (PARTITION BY capacity_id, workload_name ORDER BY fetched_at, poll_id)
QUALIFY row_number() OVER w > 1 AND previous_state IS DISTINCT FROM workload_state
    AND fetched_at > {{as_of}} - INTERVAL 7 DAY
