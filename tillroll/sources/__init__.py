"""Table readers, the receipt file scan and table writers."""
