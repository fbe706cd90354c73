"""Count, store and analyse music play events with Apache Spark."""

__version__ = "0.1.0"
