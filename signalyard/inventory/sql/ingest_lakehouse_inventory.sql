SELECT item_id AS lakehouse_id, time_generated, i.workspace_id, item_name AS lakehouse_name,
    {{text_or: doc | description | ''}} AS description, item_type
FROM {{listed_items: 'Lakehouse'}} i LEFT JOIN {{responses: lakehouse}} ON object_id = item_id
