"""Analyses that track aircraft, airports and passengers over time."""
