"""Train, score and explain weekly demand models."""
