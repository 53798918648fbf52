"""Queries that load, merge, audit and export the warehouse."""
