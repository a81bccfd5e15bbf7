-- How many rows the raw table $1 has, and how recent they are.
SELECT '$1' AS table_name, count(*) AS total_rows,
    count(*) FILTER (fetched_at > {{as_of}} - INTERVAL 24 HOUR) AS rows_last_day,
    count(*) FILTER (fetched_at > {{as_of}} - INTERVAL 1 HOUR) AS rows_last_hour,
    count(*) - count(fetched_at) AS rows_without_time, max(fetched_at) AS last_fetched
FROM {{raw: $1}}
