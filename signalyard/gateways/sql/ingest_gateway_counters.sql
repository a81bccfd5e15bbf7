SELECT * FROM {{counters}}
