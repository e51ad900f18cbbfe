"""Customer entity resolution: find the customer ids that refer to the same firm."""
