"""Building blocks for large and skewed tables: joins, windows and scratch storage."""
