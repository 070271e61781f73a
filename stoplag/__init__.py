"""Public transport delay analytics on Spark: from real-time feeds to a live heat map."""

__version__ = "0.1.0"
