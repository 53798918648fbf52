"""Domain-agnostic distributed operators, with no cricket or insurance logic."""
