-- The distinct lineage links.
SELECT DISTINCT source, target FROM (
    SELECT {{text: e | itemId}} AS source, object_id AS target
    FROM (SELECT object_id, unnest(json_extract(doc, '$.upstreamItems[*]')) AS e FROM {{responses: lineage}})
    UNION ALL
    SELECT object_id, {{text: e | itemId}}
    FROM (SELECT object_id, unnest(json_extract(doc, '$.downstreamItems[*]')) AS e FROM {{responses: lineage}})
) WHERE source <> '' AND target <> '' AND source <> target
