"""Tests for funnels, frequent page sets and graph algorithms."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from footfall.graph import communities, components, depth, page_rank
from footfall.operators import navigation
from footfall.plans import navigation as queries
from footfall.sources.tables import access_records
from tests import brute_force
from tests.builders import make_dataframe
from tests.shuffles import get_shuffle_schemas
from tests.tables import assert_same_rows, load, collect_objects, rows

LINKS_SCHEMA = {"source": "string", "target": "string", "weight": "bigint"}


def create_links_df(spark, transitions):
    pages = {page for link in transitions for page in link}
    weighted_links = [(*link, weight) for link, weight in transitions.items()]
    return make_dataframe(
        spark, LINKS_SCHEMA, weighted_links + [(page, page, 0) for page in pages]
    )


def capture_shuffle_schemas(monkeypatch, algorithm, metric_name):
    """Return a list that collects the shuffle schemas of each step computing `metric_name`."""
    step_schemas = []
    save_and_measure = algorithm.save_and_measure

    def save_and_measure_spy(save, state_df, **metrics):
        if metric_name in metrics:
            step_schemas.append(get_shuffle_schemas(state_df))
        return save_and_measure(save, state_df, **metrics)

    monkeypatch.setattr(algorithm, "save_and_measure", save_and_measure_spy)
    return step_schemas


def test_funnel_with_repeated_step(spark, awkward_dir, as_if_large):
    steps = ["/", "/software/", "/", "/"]
    visits_by_step = Counter()
    for session_pages in brute_force.sessionise_views(
        load(awkward_dir, "access_records")
    ):
        remaining_pages = iter(session_pages)
        for step_no, page in enumerate(steps, 1):
            visits_by_step[step_no] += page in remaining_pages

    result_df = navigation.visit_funnel(access_records(spark, awkward_dir), steps)

    assert visits_by_step[4] > 0
    assert_same_rows(result_df.select("step_no", "visits"), visits_by_step.items())


def test_frequent_page_sets(spark, data_dir):
    baskets = [
        set(session)
        for session in brute_force.sessionise_views(load(data_dir, "access_records"))
    ]
    min_support_count = max(10, math.ceil(len(baskets) / 100))
    expected = [
        (" | ".join(pages), len(pages), count, count / len(baskets))
        for pages, count in brute_force.find_frequent_itemsets(
            baskets, min_support_count
        )
        if len(pages) > 1
    ]

    assert expected
    assert_same_rows(queries.frequent_page_sets(spark, data_dir), expected)


def test_page_rank_is_within_tolerance(spark, data_dir):
    expected = brute_force.compute_page_rank(
        *brute_force.build_navigation_graph(load(data_dir, "access_records"))
    )

    ranks = dict(rows(queries.page_rank(spark, data_dir)))

    assert ranks == pytest.approx(expected, rel=0.001)
    assert sum(ranks.values()) == pytest.approx(1)


@pytest.mark.parametrize("last_link", [("c", "d"), ("d", "c")])
def test_page_rank_converges_with_rank_sink(spark, last_link):
    transitions = Counter({("a", "b"): 1, ("b", "a"): 1, ("c", "a"): 1, last_link: 500})

    ranks = dict(rows(page_rank.page_rank(create_links_df(spark, transitions))))

    assert ranks == pytest.approx(
        brute_force.compute_page_rank(list("abcd"), transitions), rel=0.001
    )
    assert min(ranks.values()) >= 0.15 / 4
    assert sum(ranks.values()) == pytest.approx(1, abs=1e-9)


def test_page_rank_iterates_without_shuffling_links_or_page_names(
    spark, as_if_large, monkeypatch
):
    step_schemas = capture_shuffle_schemas(monkeypatch, page_rank, "largest_change")
    transitions = Counter({("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 1})

    ranks = dict(rows(page_rank.page_rank(create_links_df(spark, transitions))))

    assert ranks == pytest.approx(
        brute_force.compute_page_rank(list("abc"), transitions), rel=0.001
    )
    shuffle_schemas = [schema for step in step_schemas for schema in step]
    assert shuffle_schemas
    assert not [
        schema
        for schema in shuffle_schemas
        if "string" in schema or "chance:" in schema
    ]


def test_click_depth(spark, data_dir):
    graph = brute_force.build_navigation_graph(load(data_dir, "access_records"))

    assert_same_rows(
        queries.click_depth(spark, data_dir), brute_force.compute_click_depths(*graph)
    )


def test_click_depth_handles_long_chain(spark):
    pages = ["/", *(f"/{n}/" for n in range(600))]
    transitions = Counter(dict.fromkeys(pairwise(pages), 2))
    transitions.update(
        [*pairwise(reversed(pages)), ("/100/", "/400/"), ("/island/", "/")]
    )

    result_df = depth.click_depth(create_links_df(spark, transitions))

    assert_same_rows(
        result_df, brute_force.compute_click_depths([*pages, "/island/"], transitions)
    )


def test_community_modularity_is_comparable_to_site_sections(spark, data_dir):
    _, transitions = brute_force.build_navigation_graph(
        load(data_dir, "access_records")
    )
    weights = Counter(page for link in transitions.elements() for page in link)
    sections = {page: "/".join(page.split("/")[:2]) for page in weights}

    result_rows = collect_objects(queries.page_communities(spark, data_dir))

    labels = {row.page: row.community for row in result_rows}
    assert {row.page: row.weight for row in result_rows} == weights
    assert all(
        label <= page and labels[label] == label for page, label in labels.items()
    )
    assert (
        brute_force.modularity(transitions, labels)
        > brute_force.modularity(transitions, sections) - 0.1
    )


def test_communities_recover_loosely_connected_cliques(spark):
    cliques = [[f"{name}{n}" for n in range(5)] for name in "abcd"]
    transitions = Counter(
        {pair: 3 for clique in cliques for pair in combinations(clique, 2)}
    )
    transitions.update([("a4", "b1"), ("b4", "c1"), ("c4", "d1")])

    result_df = communities.detect_page_communities(
        create_links_df(spark, transitions)
    ).select("page", "community")

    assert_same_rows(
        result_df, [(page, clique[0]) for clique in cliques for page in clique]
    )


def test_communities_partition_uniform_chain(spark):
    transitions = Counter(pairwise(f"/{n:03d}/" for n in range(60)))

    result_df = communities.detect_page_communities(
        create_links_df(spark, transitions)
    ).select("page", "community")

    assert brute_force.modularity(transitions, dict(rows(result_df))) > 0.7


def test_community_sweeps_do_not_shuffle_edges_or_page_names(
    spark, as_if_large, monkeypatch
):
    sweep_schemas = capture_shuffle_schemas(monkeypatch, communities, "won")
    transitions = Counter({("a", "b"): 9, ("b", "c"): 1, ("c", "d"): 9})

    result_df = communities.detect_page_communities(create_links_df(spark, transitions))

    assert_same_rows(
        result_df, [("a", 9, "a"), ("b", 10, "a"), ("c", 10, "c"), ("d", 9, "c")]
    )
    shuffle_schemas = [schema for sweep in sweep_schemas for schema in sweep]
    assert shuffle_schemas
    assert not [
        schema
        for schema in shuffle_schemas
        if "string" in schema or "weight:" in schema
    ]


def test_connected_components_of_chain_star_and_pair(spark):
    chain = random.Random(0).sample(range(400), 400)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(501, 600)), (700, 701)]

    result_df = components.connected_components(
        make_dataframe(spark, {"source": "int", "target": "int"}, edges)
    )

    nodes_by_label = defaultdict(list)
    for node, label in sorted(rows(result_df)):
        nodes_by_label[label].append(node)
    assert list(nodes_by_label.values()) == [
        list(range(400)),
        list(range(500, 600)),
        [700, 701],
    ]
