"""Queries over match archives and match documents."""
