"""Reports and event logs from the on-premises gateway machines."""
