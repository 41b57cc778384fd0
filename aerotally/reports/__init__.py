"""The standard reports, and further reports on traffic, delays and routes."""
