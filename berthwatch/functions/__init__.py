"""Column-level helpers: exact arithmetic, time fields, levels and ids."""
