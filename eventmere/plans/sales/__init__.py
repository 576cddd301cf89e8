"""Sales by country, item and day."""
