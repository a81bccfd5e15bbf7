SELECT * FROM {{executions}}
