"""Rail punctuality analytics on Spark: from stop-level train events to delay reports."""

__version__ = "0.1.0"
