"""Optimal binary labeling of a small graph's nodes using a minimum s-t cut."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Select the nodes that maximize total gain minus the total weight of cut edges.

    A positive gain is an edge from the source and a negative gain is an edge to the sink. At max
    flow, the nodes reachable from the source in the residual graph are the smallest optimal set.
    """
    source, sink = len(gains), len(gains) + 1
    residual: list[dict[int, int]] = [{} for _ in range(len(gains) + 2)]
    for node, gain in enumerate(gains):
        tail, head = (source, node) if gain > 0 else (node, sink)
        residual[tail][head], residual[head][tail] = abs(gain), 0
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    while sink in (levels := _bfs_levels(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(len(gains))]


def _bfs_levels(residual: list[dict[int, int]], source: int) -> dict[int, int]:
    """Return the distance from the source to each reachable node in the residual graph."""
    levels, queue = {source: 0}, [source]
    for node in queue:
        for head, capacity in residual[node].items():
            if capacity and head not in levels:
                levels[head] = levels[node] + 1
                queue.append(head)
    return levels


def _push_blocking_flow(
    residual: list[dict[int, int]], levels: dict[int, int], source: int, sink: int
) -> None:
    """Run one phase of Dinic's algorithm iteratively, so long paths avoid the recursion limit."""
    level_graph = {
        node: [head for head in residual[node] if levels.get(head) == level + 1]
        for node, level in levels.items()
    }
    path = [source]
    while level_graph[source]:
        node = path[-1]
        if node == sink:
            edges = list(zip(path, path[1:]))
            flow = min(residual[tail][head] for tail, head in edges)
            for tail, head in edges:
                residual[tail][head] -= flow
                residual[head][tail] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
