SELECT * EXCLUDE (item_id, duration_ms) FROM {{applications}}
