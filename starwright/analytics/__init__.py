"""Customer, product and basket analytics: scores, sketches and fitted models."""
