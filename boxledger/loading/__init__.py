"""Load provider deliveries into stored tables."""
