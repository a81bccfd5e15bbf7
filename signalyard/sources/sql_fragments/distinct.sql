-- The raw table $1 without its repeated rows.
SELECT DISTINCT * FROM {{raw: $1}}
