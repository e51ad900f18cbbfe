"""Clean the export and the change feed, and model them as a star schema."""
