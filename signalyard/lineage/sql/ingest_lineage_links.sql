WITH reported AS (
    SELECT {{text: e | itemId}} AS source_id, object_id AS target_id, fetched_at
    FROM (SELECT *, unnest(json_extract(doc, '$.upstreamItems[*]')) AS e FROM {{responses: lineage}})
    UNION ALL
    SELECT object_id, {{text: e | itemId}}, fetched_at
    FROM (SELECT *, unnest(json_extract(doc, '$.downstreamItems[*]')) AS e FROM {{responses: lineage}})
), links AS (
    SELECT source_id, target_id, max(fetched_at) AS time_generated FROM reported
    WHERE source_id <> '' AND target_id <> '' AND source_id <> target_id GROUP BY ALL
)
SELECT links.*, s.display_name AS source_name, s.item_type AS source_type, s.workspace_id AS source_workspace_id,
    t.display_name AS target_name, t.item_type AS target_type, t.workspace_id AS target_workspace_id,
    s.workspace_id <> t.workspace_id AS crosses_workspaces
FROM links LEFT JOIN workspace_items s ON s.item_id = source_id LEFT JOIN workspace_items t ON t.item_id = target_id
