"""Batch jobs that load the raw tables, run the standard reports and publish them."""
