"""A/B tests: allocation, health checks, readouts and significance."""
