"""Replace PII and secrets with surrogate values, using only Spark SQL expressions."""
