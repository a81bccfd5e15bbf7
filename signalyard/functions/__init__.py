"""Column expressions for handling timestamps, strings and JSON values in raw telemetry."""
