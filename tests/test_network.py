"""Test graph algorithms against dense linear algebra and on graphs with known results."""

from itertools import combinations

import numpy as np
import pytest

from aerotally.network import communities, components, journeys, pagerank
from aerotally.sources.tables import read_flights
from tests.support import DEFAULT_FLIGHT, multiset, flights, rows


def network(spark, edges):
    return flights(
        spark, *[{"origin_airport": a, "destination_airport": b} for a, b in edges]
    )


def build_weight_matrix(flights_df):
    route_counts = rows(
        flights_df.where("cancelled = 0"), "origin_airport", "destination_airport"
    )
    edges = {
        route: n
        for route, n in route_counts.items()
        if None not in route and route[0] != route[1]
    }
    codes = sorted({code for route in edges for code in route})
    weights = np.zeros((len(codes), len(codes)))
    for (origin, destination), count in edges.items():
        weights[codes.index(origin), codes.index(destination)] = count
    return codes, weights


def assert_exact_pagerank(flights_df):
    codes, weights = build_weight_matrix(flights_df)
    size = len(codes)
    departures = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        departures > 0, weights / np.maximum(departures, 1), 1 / size
    )
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
    )

    actual = sorted(pagerank.airport_pagerank(flights_df).collect())
    assert [row[:2] for row in actual] == list(zip(codes, departures.ravel()))
    assert [row.score for row in actual] == pytest.approx(expected, rel=5e-4)
    assert sum(row.score for row in actual) == pytest.approx(1)


def test_pagerank_matches_exact_solution_on_sample_network(spark, sample):
    assert_exact_pagerank(read_flights(spark, sample))


def test_pagerank_handles_cycles_dangling_nodes_self_loops_and_nulls(spark):
    cycle = [(f"C{n}", f"C{(n + 1) % 5}") for n in range(5)]
    feeders = [("FEEDER", "C0")] * 3 + [("FEEDER", "DEAD END")]
    assert_exact_pagerank(
        network(spark, [*cycle, *feeders, ("LOOP", "LOOP"), (None, "C1")])
    )


def test_long_chain_is_one_connected_component(spark):
    chain = [(f"N{n:03}", f"N{n + 1:03}") for n in range(120)]
    result_df = components.route_network_components(
        network(spark, [*chain, ("Y", "X"), ("Z", "Z")])
    )
    sizes = rows(result_df, "component", "component_size")
    assert sizes == {("N000", 121): 121, ("X", 2): 2}


def test_fewest_legs_minimizes_leg_count_before_distance(spark):
    edges = [
        ("A", "B", 1),
        ("B", "C", 1),
        ("C", "D", 1),
        ("A", "C", 50),
        ("B", "D", 70),
    ]
    columns = ("origin_airport", "destination_airport", "distance")
    trips_df = journeys.fewest_legs(
        flights(spark, *[dict(zip(columns, edge)) for edge in edges])
    )
    assert rows(trips_df) == multiset(
        *[(a, b, 1, miles) for a, b, miles in edges], ("A", "D", 2, 51)
    )


def test_fewest_legs_uses_shortcut_in_long_chain(spark):
    size = 70
    edges = [(str(n), str(n + 1)) for n in range(size)] + [("10", "20")]
    expected = []
    for a, b in combinations(range(size + 1), 2):
        legs = b - a - (9 if a <= 10 and b >= 20 else 0)
        expected.append((str(a), str(b), legs, legs * DEFAULT_FLIGHT["distance"]))
    assert rows(journeys.fewest_legs(network(spark, edges))) == multiset(*expected)


def test_earlier_indirect_arrival_enables_onward_connection(spark):
    legs = [
        ("S", "B", 1200),
        ("S", "A", 100),
        ("A", "B", 245),
        ("B", "C", 430),
        ("B", "D", 429),
    ]
    columns = ("origin_airport", "destination_airport", "scheduled_departure")
    result_df = journeys.earliest_arrivals(
        flights(spark, *[dict(zip(columns, x)) for x in legs]), "S"
    )
    assert rows(result_df, "airport_code", "arrival_minute") == multiset(
        ("A", 120), ("B", 225), ("C", 330)
    )


def test_detects_planted_communities(spark):
    regions = [[f"{region}{n}" for n in range(6)] for region in "EWN"]
    internal_edges = [
        pair for region in regions for pair in combinations(region, 2)
    ] * 3
    flights_df = network(
        spark, [*internal_edges, ("E0", "W0"), ("W0", "N0"), ("E1", "E1"), ("E1", None)]
    )
    for row in communities.airport_communities(flights_df).collect():
        assert (row.community, row.community_size) == (row.airport_code[0] + "0", 6)
        assert row.internal_share == 15 / row.flights


def test_sample_network_communities_have_high_modularity(spark, sample):
    flights_df = read_flights(spark, sample)
    codes, directed = build_weight_matrix(flights_df)
    actual = sorted(communities.airport_communities(flights_df).collect())
    assert [row.airport_code for row in actual] == codes

    normalized = (directed + directed.T) / (2 * directed.sum())
    labels = np.array([row.community for row in actual])
    modularity_matrix = normalized - np.outer(
        normalized.sum(axis=0), normalized.sum(axis=0)
    )
    # The sequential Louvain method reaches a modularity of 0.474 to 0.479 on this network.
    assert modularity_matrix[labels[:, None] == labels].sum() > 0.46

    np.fill_diagonal(modularity_matrix, 0)
    gains = {
        label: modularity_matrix[:, labels == label].sum(axis=1)
        for label in set(labels)
    }
    for index, row in enumerate(actual):
        assert (
            gains[row.community][index]
            >= max(gain[index] for gain in gains.values()) - 1e-12
        )
        assert row.internal_share > 0 or row.community_size == 1


@pytest.mark.parametrize(
    "job", [pagerank.airport_pagerank, communities.airport_communities]
)
def test_graph_without_valid_edges_returns_no_airports(spark, job):
    assert rows(job(network(spark, [("A", "A"), ("A", None)]))) == multiset()
