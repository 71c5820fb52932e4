"""A Spark data warehouse for orders: Bronze, Silver and Gold loads, data quality checks and sales reports."""

__version__ = "0.1.0"
