"""Business reports built on the sales mart, order items and the order collection."""
