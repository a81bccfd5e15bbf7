-- The time from $1 to $2 in milliseconds, cut toward zero.
(epoch_us($2) - epoch_us($1)) // 1000
