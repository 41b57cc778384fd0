"""Reusable DataFrame operators. None assumes that a group fits in a single partition."""
