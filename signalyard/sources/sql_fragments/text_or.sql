-- The same, but $3 if the key is absent or there is no value $1.
CASE WHEN json_type($1, '$.$2') IS NULL THEN $3 ELSE {{text: $1 | $2}} END
