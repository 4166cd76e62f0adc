"""Reusable column expressions, all built from Spark's JVM-side functions."""
