"""meridian: Spark jobs for segment order statistics, return-trip matching and co-actor graph search.

Every operator takes and returns DataFrames built from Spark's own column
expressions, so the same code runs on a laptop session or a large cluster.
"""

__all__ = ["runtime"]
