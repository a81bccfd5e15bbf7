SELECT data_source, count(*) AS total_queries, 100 * avg(success::INT) AS success_rate,
    avg(execution_ms) AS avg_duration_ms
FROM {{executions}} WHERE time_generated >= {{as_of}} - INTERVAL 24 HOUR GROUP BY ALL
