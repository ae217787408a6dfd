"""The order analyses: each is a DataFrame function over the order table."""
