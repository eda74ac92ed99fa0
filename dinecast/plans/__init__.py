"""DataFrame-to-DataFrame transformations that compose operators to build the demand study tables."""
