"""Card-payment analytics and provider routing on Apache Spark."""

__version__ = "0.1.0"
