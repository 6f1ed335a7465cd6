"""Generic DataFrame operations that work with any table definition."""
