-- The pages $1, with the elements of their list.
SELECT *, CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]')
    WHEN feed = 'audit_feed' THEN json_extract(doc, '$.activityEventEntities[*]')
    ELSE json_extract(doc, '$.value[*]') END AS elements
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM $1)
