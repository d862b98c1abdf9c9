"""Readers and writers for landed files, stored tables, exports and databases."""
