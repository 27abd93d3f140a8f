"""Airport operations and aircraft-parts procurement analytics on Apache Spark."""

__version__ = "0.1.0"
