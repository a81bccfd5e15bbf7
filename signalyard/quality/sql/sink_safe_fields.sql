WITH fields AS (
    SELECT page_id, element_number, unnest(json_keys(rec)) AS field_name, unnest(json_extract(rec, '$.*')) AS value
    FROM {{records: {{distinct: landed_pages}} | custom}}
), named AS (
    SELECT *, json_extract_string(value, '$') AS whole,
        CASE WHEN field_name = '' THEN 'Unknown' WHEN regexp_matches(field_name, '^[A-Za-z]') THEN '' ELSE 'Col_' END
            || regexp_replace(field_name, '\W', '_', 'g') AS clean_name
    FROM fields
)
SELECT page_id, element_number, field_name, clean_name,
    count(*) OVER (PARTITION BY page_id, element_number, clean_name) > 1 AS collides,
    if(length(whole) > 1000, left(whole, 997) || '...', whole) AS clean_value, length(whole) > 1000 AS was_cut
FROM named QUALIFY json_type(value) = 'VARCHAR'
