SELECT row_number() OVER (ORDER BY count(*) DESC, error_message, data_source)::INT AS error_rank, error_message,
    data_source, count(*) AS error_count
FROM {{executions}} WHERE NOT success AND time_generated >= {{as_of}} - INTERVAL 24 HOUR
GROUP BY error_message, data_source QUALIFY error_rank <= 10
