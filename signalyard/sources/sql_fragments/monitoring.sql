-- The state of built-in monitoring in each workspace.
SELECT w.workspace_id,
    CASE WHEN r.http_status = 200 THEN 'enabled' WHEN r.http_status = 404 THEN 'disabled'
        WHEN i.items IS NULL THEN 'unknown' WHEN i.found IS NOT NULL THEN 'enabled'
        ELSE 'disabled' END AS monitoring_state,
    CASE WHEN r.http_status IN (200, 404) THEN 'direct_api' WHEN i.items > 0 THEN 'items_scan' END AS detection_method,
    CASE WHEN r.http_status IN (200, 404) THEN {{text: r.doc | eventhouseId}} ELSE i.found END AS eventhouse_id,
    coalesce(i.items, 0) AS item_count
FROM (SELECT workspace_id FROM workspace_snapshots UNION SELECT workspace_id FROM workspace_items) w
LEFT JOIN {{responses: monitoring}} r ON r.object_id = w.workspace_id
LEFT JOIN (
    SELECT workspace_id, count(*) AS items,
        min(item_id) FILTER (item_type ILIKE 'eventhouse' AND display_name ILIKE '%monitor%') AS found
    FROM workspace_items GROUP BY ALL
) i ON i.workspace_id = w.workspace_id
