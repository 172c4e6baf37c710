"""Models that are trained, stored and applied as Spark tables."""
