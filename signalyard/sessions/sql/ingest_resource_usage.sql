SELECT time_generated, r.workspace_id, session_id, application_id, r.item_id, item_type, display_name AS item_name,
    r.* EXCLUDE (time_generated, workspace_id, session_id, application_id, item_id)
FROM {{readings}} r LEFT JOIN workspace_items i ON i.item_id = r.item_id
