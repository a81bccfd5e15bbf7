SELECT (place - 1) // 1000 + 1 AS batch_number, count(*)::INT AS records, arg_min(event_id, place) AS first_event_id,
    arg_max(event_id, place) AS last_event_id
FROM (SELECT event_id, row_number() OVER (ORDER BY fetched_at, event_id) AS place FROM audit_events) GROUP BY ALL
