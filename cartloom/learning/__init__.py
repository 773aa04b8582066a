"""Models trained on order history and evaluated on held-out orders."""
