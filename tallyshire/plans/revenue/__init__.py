"""Monthly sales and tax feeds and their annual aggregates."""
