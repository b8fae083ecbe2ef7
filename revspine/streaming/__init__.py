"""Structured Streaming jobs over the change feeds.

Changes may be duplicated or arrive arbitrarily late but must be counted exactly once, so no
stream uses a watermark. State looked up by record key is kept in Spark's state store; state
queried by time or ID range is kept in Parquet. In both cases, a batch reads only the history it
affects. Every write is labelled with its batch ID, so replaying a batch is idempotent.
"""
