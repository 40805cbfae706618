"""Load health-record CSV files into clean, current-state tables with Apache Spark."""

__version__ = "0.1.0"
