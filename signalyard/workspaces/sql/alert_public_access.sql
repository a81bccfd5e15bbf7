SELECT time_generated, workspace_id, workspace_name, access_point_enabled, sensitivity_label, 'Medium' AS alert_severity
FROM {{snapshots}} WHERE public_access AND lake_access_enabled AND time_generated > {{as_of}} - INTERVAL 1 HOUR
