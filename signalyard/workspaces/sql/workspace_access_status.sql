SELECT workspace_id, workspace_name, time_generated, lake_access_enabled, access_point_enabled, public_access,
    is_on_dedicated_capacity
FROM {{snapshots}} WHERE endpoint = 'admin' AND time_generated > {{as_of}} - INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY time_generated DESC) = 1
