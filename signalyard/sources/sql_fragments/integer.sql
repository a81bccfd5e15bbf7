-- The whole number at path $2 of the JSON value $1, or null.
CASE WHEN json_type($1, '$.$2') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string($1, '$.$2') AS BIGINT) END
