-- The event log entries of the gateway service.
SELECT fetched_at AS time_generated, computer, channel, provider, event_level,
    CASE event_level WHEN 1 THEN 'Critical' WHEN 2 THEN 'Error' WHEN 3 THEN 'Warning' WHEN 4 THEN 'Information'
        ELSE 'Unknown' END AS severity,
    raw_data AS event_message, 'event_log' AS log_type
FROM {{raw: gateway_lines}}
WHERE channel = 'Operational' AND event_level BETWEEN 1 AND 3 OR channel = 'Application' AND provider = 'GatewayService'
