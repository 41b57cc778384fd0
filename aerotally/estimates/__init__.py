"""Approximations from sketches and samples, for metrics that are expensive to compute exactly."""
