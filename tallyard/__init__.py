"""Supply analytics, validated table maintenance, access reviews and corpus preparation on Apache Spark."""

__version__ = "0.2.0"
