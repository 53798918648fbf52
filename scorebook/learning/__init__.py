"""Domain-agnostic ``pyspark.ml`` stages for regression on numeric and categorical features."""
