"""Data quality: check suites per layer, violation reports, and quality gates for loads."""
