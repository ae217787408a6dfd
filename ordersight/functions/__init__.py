"""Column-level helpers: exact rounding, shared order measures and date keys."""
