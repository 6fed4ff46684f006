"""Network route and device health analytics on Apache Spark."""

__version__ = "0.1.0"
