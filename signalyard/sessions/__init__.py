"""Monitored Spark sessions: applications, logs, history metrics and resource usage."""
