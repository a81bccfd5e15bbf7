-- Each run as its last poll saw it.
SELECT * FROM {{run_polls}} QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) = 1
