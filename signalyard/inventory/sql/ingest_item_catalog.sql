WITH workspaces AS (
    SELECT * FROM workspace_snapshots WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY fetched_at DESC, endpoint) = 1
)
SELECT item_id, i.fetched_at AS time_generated, workspace_id, w.display_name AS workspace_name, capacity_id,
    is_on_dedicated_capacity, item_type, coalesce(nullif(i.display_name, ''), model_name, '') AS item_name,
    coalesce(i.description, '') AS item_description, {{time: i.created_date}} AS created_date,
    {{time: i.modified_date}} AS modified_date
FROM {{raw: workspace_items}} i LEFT JOIN workspaces w USING (workspace_id)
