SELECT collected_at, a.workspace_id, item_id, item_type, a.* EXCLUDE (collected_at, workspace_id, item_id)
FROM {{applications}} a JOIN workspace_items USING (item_id)
WHERE lower(item_type) IN ('notebook', 'sparkjobdefinition', 'lakehouse')
