"""Star schema: an order line fact table with product, time and customer dimensions."""
