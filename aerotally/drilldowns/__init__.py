"""Intermediate results of the standard reports, for tracing a metric to its source records."""
