"""Reading, validating, loading and exporting order data."""
