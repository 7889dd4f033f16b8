"""Rating analytics, recommendations and latency monitoring for an online shop, on Spark."""

__version__ = "0.1.0"
