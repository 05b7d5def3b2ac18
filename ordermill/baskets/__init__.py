"""Market basket analysis and buyer similarity for the cross-sell carousel."""
