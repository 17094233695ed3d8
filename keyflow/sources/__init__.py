"""Record logs: envelope schema, scans, record identity and log writers."""
