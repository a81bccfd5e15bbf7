SELECT item_id AS mirrored_db_id, time_generated, i.workspace_id, item_name AS mirrored_db_name,
    {{text_or: doc | status | 'Unknown'}} AS status, {{time: {{text: doc | lastSyncTime}}}} AS last_sync_time
FROM {{listed_items: 'MirroredDatabase'}} i LEFT JOIN {{responses: mirror_status}} ON object_id = item_id
