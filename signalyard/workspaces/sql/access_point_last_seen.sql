-- The job estimates capacity_count with a sketch, which is exact for as few capacities as a workspace has.
SELECT workspace_id, workspace_name, public_access, max(time_generated) AS last_seen,
    count(DISTINCT nullif(capacity_id, '')) AS capacity_count
FROM {{snapshots}} WHERE access_point_enabled AND time_generated > {{as_of}} - INTERVAL 7 DAY GROUP BY ALL
