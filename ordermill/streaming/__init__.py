"""Tables maintained by Structured Streaming with exactly-once results, including late data."""
