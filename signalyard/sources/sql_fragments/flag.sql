-- The boolean at path $2 of the JSON value $1, or null.
CASE WHEN json_type($1, '$.$2') = 'BOOLEAN' THEN json_extract_string($1, '$.$2') = 'true' END
