"""End-to-end pipelines, from raw input to published and validated gold tables."""
