"""Invoice analytics: billings, revenue, FX effects, receivables and approximate aggregates."""
