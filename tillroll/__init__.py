"""tillroll: retail sales and returns, from raw extracts to analysis-ready tables, on Spark."""

__version__ = "0.1.0"
