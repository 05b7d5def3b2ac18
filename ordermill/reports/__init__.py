"""Standard product and experiment reports, computed from the fact table."""
