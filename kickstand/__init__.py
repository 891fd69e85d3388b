"""Kickstand: warehouse loads, analytics and alerts for shared-scooter fleets, on Apache Spark."""

__version__ = "0.1.0"
