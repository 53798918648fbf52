"""Train and register premium models from policy records, and use them to price quote requests."""
