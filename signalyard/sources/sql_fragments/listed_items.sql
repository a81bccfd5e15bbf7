-- The inventory rows of the item types $1.
SELECT item_id, fetched_at AS time_generated, workspace_id, coalesce(display_name, '') AS item_name, item_type,
    coalesce(description, '') AS description
FROM {{raw: workspace_items}} WHERE item_type IN ($1)
