SELECT DISTINCT workspace_id, endpoint, time_generated, workspace_name, lake_access_enabled, public_access,
    'High' AS alert_severity,
    'The lake access point is on, although it was off at some time in the week before.' AS alert_description
FROM {{snapshots}} s
WHERE access_point_enabled AND EXISTS (
    SELECT 1 FROM {{snapshots}} b WHERE b.workspace_id = s.workspace_id AND NOT b.access_point_enabled
        AND b.time_generated > s.time_generated - INTERVAL 7 DAY
        AND b.time_generated < s.time_generated - INTERVAL 1 DAY
)
