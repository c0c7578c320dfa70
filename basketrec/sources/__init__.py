"""Readers and writers: shop tables, databases, the model store and SQL scripts."""
