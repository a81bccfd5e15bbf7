-- The raw table $1, with its poll time as a plain UTC timestamp so that the session's zone does not matter.
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at) FROM $1
