"""Column-level helpers: parsing, rounding, padding, calendar and location parts."""
