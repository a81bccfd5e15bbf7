WITH pages AS {{pages: {{distinct: landed_pages}}}}
SELECT page_id, element_number, feed, if(json_type(e) = 'OBJECT', 'record', 'not_object') AS outcome,
    if(outcome = 'record', len(list_distinct(json_keys(e))), NULL)::INT AS field_count,
    if(outcome = 'record', e::VARCHAR, NULL) AS record_json
FROM (SELECT page_id, feed, unnest(elements) AS e, generate_subscripts(elements, 1)::INT AS element_number FROM pages)
UNION ALL
SELECT page_id, 0, feed, if(doc IS NULL, 'broken', 'empty'), NULL, NULL FROM pages WHERE coalesce(len(elements), 0) = 0
