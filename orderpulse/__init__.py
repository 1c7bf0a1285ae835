"""orderpulse: food-order analytics on Spark.

Raw JSON order messages are validated and normalized into clean orders,
counted per dish, kitchen and city, folded into serving tables, and
turned into leaderboards, dashboard figures and load-balancing advice, in
batch and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
