"""Order analytics and experiment evaluation for a food-ordering service, on PySpark."""

__version__ = "0.1.0"
