"""Loading CSV input into typed raw tables."""
