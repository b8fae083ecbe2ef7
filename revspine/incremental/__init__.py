"""Incremental table updates from change data capture (CDC) feeds."""
