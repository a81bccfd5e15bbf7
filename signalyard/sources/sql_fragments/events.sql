-- Every polled audit event with its creation time.
SELECT *, created >= fetched_at - INTERVAL 24 HOUR AS is_recent
FROM (SELECT *, {{time: creation_time}} AS created FROM {{raw: audit_events}})
