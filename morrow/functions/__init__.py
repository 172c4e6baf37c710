"""Column expressions evaluated entirely in the JVM."""
