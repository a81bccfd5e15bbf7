SELECT time_generated, workspace_id, workspace_name, 'public_access' AS alert_name, 'Medium' AS alert_severity
FROM {{snapshots}} WHERE public_access AND lake_access_enabled
UNION ALL
SELECT time_generated, workspace_id, workspace_name, 'missing_label', 'Low'
FROM {{snapshots}} WHERE (public_access OR lake_access_enabled) AND sensitivity_label IN ('', 'N/A')
