"""Column expressions for JSON, timestamps, paths and coordinates. All run natively in the JVM."""
