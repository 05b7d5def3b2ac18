"""Statistical models of orders and buyers, fitted and applied on Spark."""
