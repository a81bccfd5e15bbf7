-- The objects (rec) on the pages $1 of the feed $2.
SELECT * FROM (
    SELECT * EXCLUDE (body, doc, elements), unnest(elements) AS rec,
        generate_subscripts(elements, 1)::INT AS element_number
    FROM {{pages: $1}} WHERE feed = '$2'
) WHERE json_type(rec) = 'OBJECT'
