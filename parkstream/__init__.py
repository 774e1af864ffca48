"""parkstream: Spark jobs for parking-garage occupancy, shuttle departure times and the
chat assistant that answers parking questions.

Every operator is a function over DataFrames built on Spark's public API. Operators never
collect data to the driver and never read the clock: reference times are passed as ``as_of``.
"""

__all__ = ["session", "schemas", "series"]
