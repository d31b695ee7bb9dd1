"""Change data capture and two-way table sync for a fleet of tills, on Apache Spark."""

__version__ = "0.1.0"
