"""buyline: purchasing analytics as lazy Spark DataFrame functions.

Operators take DataFrames and keyword parameters and return DataFrames.
Plans take a folder of stored tables, load them with declared schemas and
run an operator over them.  Streaming jobs keep running aggregates current
as purchase orders and deliveries arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
