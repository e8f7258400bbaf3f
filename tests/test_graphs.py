"""Test redirect resolution and cross-language topics against brute-force references."""

import random
from collections import Counter, defaultdict

from pagetally.analytics.across_languages import cross_language_topics
from pagetally.operators.graphs import connected_components, resolve_redirects
from pagetally.sources.tables import SCHEMAS
from pagetally.sql_terms import COMMON_CTES
from tests.building import row_multiset, make_df
from tests.comparing import run_sql, sorted_rows


def reference_components(edges):
    neighbors = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbors[a].add(b)
            neighbors[b].add(a)
    unvisited = set(neighbors)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbor for vertex in frontier for neighbor in neighbors[vertex]
            }
            - component
        ):
            component = component | frontier
        unvisited -= component
        yield frozenset(component)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(300)]
    edges += [(1000, leaf) for leaf in range(1001, 1400)] + [(-1, -1)]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ]
    components = defaultdict(list)
    for vertex, label in connected_components(
        make_df(spark, edges, "a bigint, b bigint")
    ).collect():
        components[label].append(vertex)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, reference_components(edges))
    )


def test_resolve_redirects_follows_long_chains_and_detects_cycles(spark):
    chain = [("en", f"C{i}", f"C{i - 1}") for i in range(1, 130)]
    cycles = [
        ("en", f"L{n}_{i}", f"L{n}_{(i + 1) % n}")
        for n in (1, 2, 3, 8)
        for i in range(n)
    ]
    cycles.append(("en", "Into_loop", "L3_0"))
    edge_cases = [("de", "C5", "C4"), ("en", "C0", None)]
    resolved_df = resolve_redirects(
        make_df(spark, chain + cycles + edge_cases, SCHEMAS["page_redirects"])
    )
    assert set(row_multiset(resolved_df)) == {
        *(("en", f"C{i}", "C0", i, False) for i in range(1, 130)),
        *(("en", name, name, 0, True) for _, name, _ in cycles),
        ("de", "C5", "C4", 1, False),
    }


def test_topics_match_brute_force(spark, any_dir):
    links_query = (
        "FROM language_links WHERE name <> 'Main_Page' AND to_name <> 'Main_Page'"
    )
    totals = sorted_rows(run_sql(f"{COMMON_CTES} FROM viewed_totals", any_dir))
    views = Counter({row[:2]: row[2] for row in totals})
    edges = [(row[:2], row[2:]) for row in sorted_rows(run_sql(links_query, any_dir))]
    expected = Counter(
        (
            *min(topic, key=lambda page: (-views[page], page)),
            len(topic),
            len({lang for lang, _ in topic}),
            sum(views[page] for page in topic),
        )
        for topic in reference_components(edges)
    )
    assert row_multiset(cross_language_topics(spark, any_dir)) == expected
