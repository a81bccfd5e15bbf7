-- In the end the stream holds the same alerts as a batch over the history.
SELECT * FROM {{alert_gateway_failure_rate}}
