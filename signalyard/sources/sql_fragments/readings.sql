-- One row per reading of each resource sample.
WITH samples AS (SELECT *, coalesce({{time: sample_time}}, fetched_at) AS time_generated FROM {{raw: resource_samples}})
SELECT * EXCLUDE (driver, executors, aggregates, sample_time, fetched_at) FROM (
    SELECT *, 'driver' AS resource_type, NULL::VARCHAR AS executor_id, unnest(driver) FROM samples
    WHERE driver IS NOT NULL
    UNION ALL
    SELECT * EXCLUDE (e), 'executor', unnest(e) FROM (SELECT *, unnest(executors) AS e FROM samples) WHERE e IS NOT NULL
    UNION ALL
    SELECT *, 'aggregate', NULL, unnest(aggregates) FROM samples WHERE aggregates IS NOT NULL
)
