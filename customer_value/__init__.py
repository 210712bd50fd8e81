"""Customer value analytics on Spark.

Scores customers by recency, frequency and monetary value over a trailing
window of orders, keeps the scores as a month-partitioned snapshot history,
exports orders into typed tables and tracks run completion through a stream
of status messages.  Everything runs as DataFrame plans; see README.md.
"""

from customer_value.config import ScoringConfig

__all__ = ["ScoringConfig"]
