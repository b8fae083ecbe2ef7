"""Column expressions and billing domain constants. All expressions run natively in the JVM."""
