"""Data quality checks that catch bad input files and records before they reach a report."""
