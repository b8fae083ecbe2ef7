"""Business-rule audits for records that pass the declared data quality checks but are still inconsistent."""
