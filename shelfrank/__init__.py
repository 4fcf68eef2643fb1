"""Spark jobs for graph-based product recommendations from reviews."""
