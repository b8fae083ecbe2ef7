"""Standard reports, built only from gold fact tables and exported as CSV."""
