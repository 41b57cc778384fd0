"""Graph algorithms on the route network.

Flights are aggregated into edges once. Each algorithm then iterates with joins and aggregations
until it converges, and materializes every iteration to shared storage, so that losing an executor
costs at most one iteration.
"""
