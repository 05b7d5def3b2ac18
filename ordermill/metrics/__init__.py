"""Product metrics: revenue, products, buyers and restaurants."""
