WITH polls AS {{snapshots}}
SELECT time_generated, workspace_id, workspace_name, lake_access_enabled, public_access, 'High' AS alert_severity
FROM polls
WHERE access_point_enabled AND time_generated > {{as_of}} - INTERVAL 1 HOUR AND workspace_id IN (
    SELECT workspace_id FROM polls
    WHERE NOT access_point_enabled
        AND time_generated > {{as_of}} - INTERVAL 7 DAY AND time_generated < {{as_of}} - INTERVAL 1 DAY
)
