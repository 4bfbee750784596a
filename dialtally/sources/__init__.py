"""Readers that normalize tables, databases, extracts and workbooks to a common raw schema."""
