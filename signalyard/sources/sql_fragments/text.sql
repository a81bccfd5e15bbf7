-- The string at path $2 of the JSON value $1, or null if it is no string.
CASE WHEN json_type($1, '$.$2') = 'VARCHAR' THEN json_extract_string($1, '$.$2') END
