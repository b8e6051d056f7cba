"""Set similarity, rating prediction and recommendation jobs for Apache Spark."""

__version__ = "0.1.0"
