"""Sales reports on products, merchants and terms of sale."""
