"""connwatch: connection-log attack detection, device status and data preparation on Spark."""
