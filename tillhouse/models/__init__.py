"""Models trained on the star schema: freight, late deliveries, customer segments and trends."""
