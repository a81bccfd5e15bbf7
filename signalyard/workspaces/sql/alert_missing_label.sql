SELECT time_generated, workspace_id, workspace_name, lake_access_enabled, public_access, 'Low' AS alert_severity
FROM {{snapshots}}
WHERE (public_access OR lake_access_enabled) AND sensitivity_label IN ('', 'N/A')
    AND time_generated > {{as_of}} - INTERVAL 24 HOUR
