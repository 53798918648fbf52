"""Queries over the stored matches and deliveries: reports, dashboard datasets and ratings."""
