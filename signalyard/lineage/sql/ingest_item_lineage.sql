SELECT item_id, i.fetched_at AS time_generated, i.workspace_id, coalesce(display_name, '') AS item_name, item_type,
    coalesce(json_array_length(doc, '$.upstreamItems'), 0)::INT AS upstream_count,
    coalesce(json_array_length(doc, '$.downstreamItems'), 0)::INT AS downstream_count
FROM {{raw: workspace_items}} i LEFT JOIN {{responses: lineage}} ON object_id = item_id
