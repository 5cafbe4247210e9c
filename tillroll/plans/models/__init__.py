"""Order, customer and product models. Each is evaluated on held-out data."""
