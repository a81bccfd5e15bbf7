-- The text $1 as type $2 if, without outer spaces, it matches $3.
CASE WHEN regexp_full_match(trim($1, ' '), $3) THEN try_cast(trim($1, ' ') AS $2) END
