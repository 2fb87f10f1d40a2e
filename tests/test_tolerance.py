"""Test tolerance operators against brute force, with limits low enough to hit every code path."""

import math
import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, rand

from forecourt.operators.chains import (
    find_clique_skylines,
    update_components,
    with_component,
    with_hops,
)
from forecourt.operators.neighbourhoods import (
    find_cheapest_neighbours,
    sum_over_neighbours,
)
from forecourt.operators.tolerance import ToleranceSpec, tolerance_join
from forecourt.plans.engines.matches import listing_comparables, search_matches
from forecourt.sources.workspace import stage
from tests.support import (
    assert_same_rows,
    make_df,
    listing,
    rows,
    run_sql,
    get_reference_sql,
    write_tables,
)

SCHEMA = "market string, id int, x double, y double"
NEARNESS = ToleranceSpec(("x", "y"), scope=("market",))
LOW_LIMITS = {"cell_points": 3, "block_rows": 40}


def generate_points(seed: int, size: int, spread: float = 5) -> list[tuple]:
    """Generate points in two markets: scattered, clustered, duplicated and exactly 10% apart."""
    rng = random.Random(seed)
    positions = [
        *[(spread ** rng.uniform(-1, 1), spread ** rng.random()) for _ in range(size)],
        *[(rng.uniform(1, 1.25), rng.uniform(1, 1.25)) for _ in range(size // 2)],
        *[(1.0, 1.0)] * 12,
        *[(x, y) for x in (81, 90, 100, 110, 121) for y in (90, 100, 110)] * 2,
    ]
    return [
        ("ab"[point_id % 2], point_id, *position)
        for point_id, position in enumerate(positions)
    ]


def is_near(base, other, spec: ToleranceSpec) -> bool:
    def is_within_tolerance(a, b):
        return all(
            abs(a[axis] - b[axis]) / a[axis] <= spec.tolerance for axis in (2, 3)
        )

    if base[0] != other[0]:
        return False
    return is_within_tolerance(base, other) or (
        spec.either_way and is_within_tolerance(other, base)
    )


def compute_hop_counts(start, points) -> dict[int, int]:
    hops, queue = {start[1]: 0}, [start]
    symmetric_spec = replace(NEARNESS, either_way=True)
    for current in queue:
        neighbours = [
            p
            for p in points
            if p[1] not in hops and is_near(current, p, symmetric_spec)
        ]
        hops.update({point[1]: hops[current[1]] + 1 for point in neighbours})
        queue.extend(neighbours)
    return hops


@pytest.mark.parametrize(
    ("tolerance", "either_way"), [(0.1, False), (0.02, True), (0.5, False)]
)
def test_tolerance_join_matches_brute_force(spark, tolerance, either_way):
    spec = replace(NEARNESS, tolerance=tolerance, either_way=either_way)
    points = generate_points(1, 150)
    invalid_points = [("a", -1, x, 1.0) for x in (None, 0.0, -1.0, math.nan, math.inf)]
    points_df = make_df(spark, points + invalid_points, SCHEMA)
    pairs_df = tolerance_join(points_df, points_df, spec, block_rows=5)
    expected = [(a[1], b[1]) for a in points for b in points if is_near(a, b, spec)]
    assert rows(pairs_df.select("base.id", "other.id")) == expected


def test_rejects_out_of_range_tolerance():
    with pytest.raises(ValueError, match="tolerance"):
        ToleranceSpec(tolerance=10)


@pytest.mark.parametrize("either_way", [False, True])
def test_neighbour_sums_in_dense_cells_match_brute_force(spark, either_way):
    spec = replace(NEARNESS, either_way=either_way)
    points = generate_points(2, 500)
    points_df = make_df(spark, points, SCHEMA)
    actual_df = sum_over_neighbours(
        points_df.drop("id").distinct(), points_df, spec, ["id"], **LOW_LIMITS
    )
    expected = {
        (a[0], *a[2:], sum(b[1] for b in points if is_near(a, b, spec))) for a in points
    }
    assert rows(actual_df) == sorted(expected)


def test_cheapest_neighbours_in_dense_cells_match_brute_force(spark):
    points = generate_points(6, 1_000)
    # Price rises with x, so a cell's cheapest points are often out of tolerance. Items repeat.
    offers = [(*point, round(point[2], 2), f"item {point[1] % 7}") for point in points]
    offers_df = make_df(spark, offers, f"{SCHEMA}, price double, item string")
    probes_df = offers_df["market", "x", "y"].distinct()
    actual_df = find_cheapest_neighbours(
        probes_df, offers_df, NEARNESS, "price", "item", 3, **LOW_LIMITS
    )

    expected = set()
    for probe in points:
        min_prices = {}
        for price, item in sorted(
            offer[4:] for offer in offers if is_near(probe, offer, NEARNESS)
        ):
            min_prices.setdefault(item, price)
        expected |= {
            (probe[0], *probe[2:], *item_price, rank)
            for rank, item_price in zip((1, 2, 3), min_prices.items())
        }
    assert rows(actual_df) == sorted(expected)


@pytest.mark.parametrize("query", [listing_comparables, search_matches])
def test_query_matches_reference_sql_for_city_with_many_distinct_engines(
    spark, tmp_path, query
):
    rng = random.Random(3)

    def generate_engine(value_type):
        horsepower = rng.randint(200, 260) / 2
        displacement = rng.randint(1900, 2300)
        return {
            "horsepower": value_type(horsepower),
            "engine_displacement": value_type(displacement),
        }

    def generate_price():
        return rng.randrange(5_000, 9_000, 10)

    listings = [
        listing(listing_id=n % 500, price=str(generate_price()), **generate_engine(str))
        for n in range(3000)
    ]
    searches = [
        {
            "search_id": n,
            "city": "Reno",
            "max_price": generate_price() - 2000.0,
            **generate_engine(float),
        }
        for n in range(300)
    ]
    input_dir = write_tables(tmp_path, listings=listings, engine_searches=searches)
    assert_same_rows(
        query(spark, input_dir).collect(),
        run_sql(get_reference_sql(query), input_dir)[1],
    )


def test_connected_components_match_graph_search(spark):
    points = generate_points(4, 700, spread=7)
    components = defaultdict(set)
    for row in with_component(make_df(spark, points, SCHEMA), NEARNESS).collect():
        components[row.market, row.component].add(row.id)
    assert sum(map(len, components.values())) == len(points) and len(components) > 50
    for member_ids in components.values():
        assert member_ids == set(compute_hop_counts(points[min(member_ids)], points))


def test_dense_clique_reduces_to_small_skyline(spark):
    points_df = spark.range(100_000).select(
        lit("a").alias("market"),
        (1 + rand(1) / 20).alias("x"),
        (1 + rand(2) / 20).alias("y"),
    )
    assert find_clique_skylines(points_df, NEARNESS).count() < 100


def get_group_member_sets(members) -> set[frozenset]:
    groups = defaultdict(set)
    for market, point_id, _, _, component in members:
        groups[market, component].add(point_id)
    return set(map(frozenset, groups.values()))


def test_update_splits_and_merges_only_affected_components(spark):
    chain = [("a", n, 100 * 1.08**n, 1.0) for n in range(5)]
    pairs = [("a", 10 + n, x, 1.0) for n, x in enumerate([500.0, 520.0, 600.0, 620.0])]
    unrelated = [
        ("a", 20, 9_000.0, 1.0),
        ("a", 21, 9_100.0, 1.0),
        ("b", 22, 560.0, 1.0),
    ]
    existing_df = stage(
        with_component(make_df(spark, chain + pairs + unrelated, SCHEMA), NEARNESS)
    )
    # The chain's midpoint moves between the two pairs, and point 21 is resent unchanged.
    changed_df = make_df(
        spark, [("a", 2, 560.0, 1.0), unrelated[1], ("a", 30, None, 1.0)], SCHEMA
    )
    upserts = {
        row.id: row
        for row in update_components(existing_df, changed_df, "id", NEARNESS).collect()
    }
    actual = get_group_member_sets(
        ({row.id: row for row in existing_df.collect()} | upserts).values()
    )
    assert actual == set(
        map(frozenset, [{0, 1}, {3, 4}, {2, 10, 11, 12, 13}, {20, 21}, {22}, {30}])
    )
    assert {2, 21, 30} <= set(upserts) and not {20, 22} & set(upserts)


def test_repeated_component_updates_match_full_recompute(spark):
    points = generate_points(6, 150)
    rng = random.Random(6)
    initial_df = with_component(make_df(spark, points, SCHEMA), NEARNESS)
    members = {row.id: row for row in initial_df.collect()}
    for _ in range(2):
        changed_ids = [*rng.sample(range(len(points)), 12), len(points)]
        points.append(("a", len(points), 1.0, 1.0))
        for point_id in changed_ids:
            _, _, x, y = rng.choice(points)
            points[point_id] = (
                points[point_id][0],
                point_id,
                x * rng.uniform(0.85, 1.15),
                y,
            )
        existing_df = make_df(
            spark, map(tuple, members.values()), f"{SCHEMA}, component bigint"
        )
        changed_df = make_df(
            spark, [points[point_id] for point_id in changed_ids], SCHEMA
        )
        members |= {
            row.id: row
            for row in update_components(
                existing_df, changed_df, "id", NEARNESS
            ).collect()
        }
        assert len(members) == len(points)
        for member_ids in get_group_member_sets(members.values()):
            assert member_ids == set(
                compute_hop_counts(points[min(member_ids)], points)
            )


@pytest.mark.parametrize("crowded", [0, 1_000])
def test_hop_counts_match_breadth_first_search(spark, crowded):
    points = generate_points(5, 60, spread=1.3)
    start_points = [points[90], points[-8]]
    members_df = with_component(make_df(spark, points, SCHEMA), NEARNESS)
    is_start = col("id").isin([start[1] for start in start_points])
    actual_df = with_hops(members_df, is_start, NEARNESS, crowded)
    expected = compute_hop_counts(start_points[0], points) | compute_hop_counts(
        start_points[1], points
    )
    assert (
        dict(actual_df["id", "hops"].collect()) == expected
        and max(expected.values()) > 2
    )
