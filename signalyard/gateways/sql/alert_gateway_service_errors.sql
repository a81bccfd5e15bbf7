SELECT computer, time_generated, severity, coalesce(event_message, '') AS event_message, count(*) AS occurrences
FROM {{service_events}} WHERE event_level IN (1, 2) GROUP BY 1, 2, 3, 4
