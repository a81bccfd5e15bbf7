-- One row per line of each of the logs $1, with its place and the number of lines of its log.
SELECT * EXCLUDE (pieces), unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place, len(pieces) AS line_count
FROM (SELECT * EXCLUDE (log_text), string_split(log_text, chr(10)) AS pieces FROM $1)
