-- The UTC time that the ISO text $1 names, or null.
list_transform([trim($1, ' ')], lambda iso: CASE
    WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?')
    THEN try_cast(regexp_extract(iso, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP)
        - coalesce(try_cast(ltrim(regexp_extract(iso, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR)
END)[1]
