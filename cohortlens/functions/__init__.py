"""Column expressions used throughout the study (all built-in, JVM-side)."""
