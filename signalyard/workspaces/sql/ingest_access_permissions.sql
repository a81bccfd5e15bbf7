SELECT g.fetched_at AS time_generated, g.workspace_id, capacity_id, g.item_id, display_name AS item_name, item_type,
    principal_id, principal_type, principal_display_name, role_name, access_right, assignment_type
FROM {{raw: role_assignments}} g LEFT JOIN workspace_items USING (item_id)
WHERE assignment_type IN ('Workspace', 'Item', 'Capacity')
