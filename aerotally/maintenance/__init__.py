"""Keep stored tables and reports correct as late, duplicate and revised records arrive."""
