-- The windows in which over a tenth of the queries failed.
SELECT window_start, window_end, count(*) AS total_queries, count(*) FILTER (NOT success) AS failed_queries,
    100.0::DOUBLE * failed_queries / total_queries AS failure_rate
FROM {{windowed_executions}} GROUP BY window_start, window_end HAVING failure_rate > 10
