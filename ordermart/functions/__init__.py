"""Column expressions for parsing export text, cleaning values, date keys and measures."""
