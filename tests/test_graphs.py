"""Test shortest paths, connected components and PageRank against brute-force implementations."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyard.model.tables import SHIPMENTS
from tallyard.operators import paths
from tallyard.plans import network
from tests.support import to_multiset, read_rows, get_sample_folder, write_tables


def compute_bfs_distances(start, adjacency):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def run_shortest_paths(spark, edges, targets):
    targets_df = spark.createDataFrame(
        [(target, target, 0) for target in targets], "node int, target int, depth int"
    )
    return paths.shortest_paths(
        spark.createDataFrame(edges, "node int, next int"), targets_df
    )


def build_supply_graph(folder):
    adjacency = defaultdict(set)
    for _, sno, _, jno, _ in read_rows(folder, SHIPMENTS):
        if sno is not None and jno is not None:
            adjacency["supplier", sno].add(("project", jno))
            adjacency["project", jno].add(("supplier", sno))
    return adjacency


@pytest.fixture(scope="module")
def shapes(spark, tmp_path_factory):
    """Write a long chain, supplier- and project-centred stars, an isolated same-name pair, and null or empty keys."""
    edges = [(f"chain{n + step}", f"link{n}") for n in range(150) for step in (0, 1)]
    edges += [("hub", f"spoke{n}") for n in range(80)] + [
        (f"spoke{n}", "hub") for n in range(80)
    ]
    edges += [
        ("same", "same"),
        ("same", "same"),
        (None, "link3"),
        ("alone", None),
        ("", ""),
    ]
    shipments = [
        (shipment_id, sno, "P1", jno, 1) for shipment_id, (sno, jno) in enumerate(edges)
    ]
    return write_tables(tmp_path_factory.mktemp("shapes"), {SHIPMENTS: shipments})


@pytest.fixture(params=["shapes", "sample"])
def graph_folder(request, shapes):
    return shapes if request.param == "shapes" else get_sample_folder("sf0.01")


@pytest.mark.parametrize("link_count", [70, 260])
def test_shortest_paths_match_breadth_first_search(spark, link_count):
    rng = random.Random(link_count)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(link_count)]
    targets = range(0, 60, 9)
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    expected = [
        (n, end, d)
        for n in range(60)
        for end, d in compute_bfs_distances(n, adjacency).items()
        if end in targets
    ]
    assert to_multiset(run_shortest_paths(spark, edges, targets)) == Counter(expected)


def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    calls = []
    original_follow_links = paths._follow_links
    monkeypatch.setattr(
        paths,
        "_follow_links",
        lambda state: calls.append(state) or original_follow_links(state),
    )
    result_df = run_shortest_paths(
        spark, [(n + 1, n) for n in range(1000)], targets=[0]
    )
    assert to_multiset(result_df) == Counter((n, 0, n) for n in range(1001))
    assert len(calls) <= math.log2(1000) + 2


def test_network_groups_match_connected_components(spark, graph_folder):
    adjacency = build_supply_graph(graph_folder)
    expected = {}
    for node in adjacency:
        if node not in expected:
            component = compute_bfs_distances(node, adjacency)
            min_sno = min(name for kind, name in component if kind == "supplier")
            expected.update(dict.fromkeys(component, (min_sno, len(component))))
    assert to_multiset(network.supply_network_groups(spark, graph_folder)) == Counter(
        k + v for k, v in expected.items()
    )


def test_supplier_importance_approximates_exact_pagerank(spark, graph_folder):
    adjacency = build_supply_graph(graph_folder)
    node_index = {node: i for i, node in enumerate(adjacency)}
    coefficients = np.eye(len(node_index))
    for node, neighbours in adjacency.items():
        coefficients[
            [node_index[neighbour] for neighbour in neighbours], node_index[node]
        ] -= 0.85 / len(neighbours)
    exact_scores = np.linalg.solve(coefficients, np.full(len(node_index), 0.15))

    scores = network.supplier_importance(spark, graph_folder).collect()
    assert {sno: (degree, score) for sno, degree, score in scores} == {
        name: (
            len(neighbours),
            pytest.approx(exact_scores[node_index[kind, name]], rel=0.01),
        )
        for (kind, name), neighbours in adjacency.items()
        if kind == "supplier"
    }
