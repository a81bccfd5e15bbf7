-- The default "now" of the jobs.
TIMESTAMP '2025-06-01 00:00:00'
