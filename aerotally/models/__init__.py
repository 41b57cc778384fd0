"""Statistical models of delays, cancellations and traffic."""
