"""Data quality checks for records that cleaning rejects or modifies, and for anomalies that pass validation."""
