"""Models trained on billing history. Predictive models are evaluated on an out-of-time holdout."""
