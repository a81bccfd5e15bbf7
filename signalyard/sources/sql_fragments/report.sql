-- The lines of the gateway report $1, with their fields in the list f, padded with empty ones.
SELECT fetched_at AS time_generated, computer, string_split(coalesce(raw_data, '') || ',,,,,,,,', ',') AS f
FROM {{raw: gateway_lines}} WHERE file_name LIKE '$1%.csv'
