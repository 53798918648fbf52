"""Queries that clean policies, train premium models and price quotes."""
