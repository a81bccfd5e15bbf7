-- Each Spark session as its last poll saw it.
SELECT *, {{time: submission_time}} AS submitted FROM {{raw: livy_sessions}}
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY fetched_at DESC) = 1
