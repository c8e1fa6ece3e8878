"""Generic relational operators: deduplication, numbering, tables and publishing."""
