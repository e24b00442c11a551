"""Tests that the generic operators match brute-force reference implementations."""

import math
import random
from collections import defaultdict
from fractions import Fraction
from statistics import mean

import pytest
from pyspark.sql import functions as F

from landfall.frames import create_local_df
from landfall.operators.chains import resolve_successor_chains
from landfall.operators.id_sets import (
    count_distinct_ids,
    add_membership_flag,
    build_id_bitmaps,
)
from landfall.operators.joins import null_safe_semi_join
from landfall.operators.latest import deduplicate_by_priority, get_latest_per_key
from landfall.operators.proximity import find_neighbours_within_radius
from landfall.operators.ranking import summarise_integer_column, top_n_per_group
from landfall.operators.spelling import fuzzy_match_names
from tests.support import assert_same_rows

EDGE_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**40, 2**63 - 1]
READING_COLUMNS = {"key": "string", "time": "int", "value": "double"}


def test_latest_per_key_keeps_ties_and_ignores_null_keys_and_times(spark):
    latest_rows = [("a", 2, 1.0), ("a", 2, None), ("A", 1, 5.0)]
    excluded_rows = [("a", 1, 9.0), ("a", None, 9.0), (None, 3, 9.0), ("b", None, 9.0)]
    df = create_local_df(spark, READING_COLUMNS, latest_rows * 2 + excluded_rows)
    assert_same_rows(get_latest_per_key(df, ["key"], "time"), latest_rows)


def test_deduplicates_by_priority_and_breaks_ties_by_value(spark):
    rows = [
        ("a", 1, 9.0),
        ("a", 2, None),
        ("a", 2, -1.0),
        ("b", None, None),
        (None, 1, 2.0),
    ]
    deduped_df = deduplicate_by_priority(
        create_local_df(spark, READING_COLUMNS, rows), ["key"], F.col("time")
    )
    assert_same_rows(deduped_df, rows[2:])


def test_null_safe_semi_join_matches_null_keys(spark):
    df = create_local_df(spark, READING_COLUMNS, [(None, 1, 1.0), ("a", 2, 1.0)])
    assert_same_rows(
        null_safe_semi_join(df, df.filter("time = 1").select("key")), [(None, 1, 1.0)]
    )


def test_counts_distinct_ids_across_full_bigint_range(spark):
    rng = random.Random(2)
    ids = [*EDGE_IDS, *range(100, 300)]
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), rng.choice(ids)) for _ in range(2000)
    ]
    groups = defaultdict(set)
    for group, record_id in rows:
        groups[group].add(record_id)
    df = create_local_df(spark, {"group": "string", "id": "bigint"}, rows)
    counts_df = count_distinct_ids(df, "id", ["group"], all="true", negative="id < 0")
    assert_same_rows(
        counts_df, [(g, len(s), sum(n < 0 for n in s)) for g, s in groups.items()]
    )


def test_bitmap_membership_is_exact(spark):
    member_ids = EDGE_IDS[::2]
    all_ids_df, members_df = (
        create_local_df(spark, {"id": "bigint"}, list(zip(ids)))
        for ids in (EDGE_IDS, member_ids)
    )
    bitmaps_df = build_id_bitmaps(members_df, "id")
    flagged_df = add_membership_flag(
        all_ids_df, "id", bitmaps_df.union(bitmaps_df), "is_member"
    )
    assert_same_rows(
        flagged_df, [(record_id, record_id in member_ids) for record_id in EDGE_IDS]
    )


def test_top_n_uses_dense_rank_and_keeps_ties(spark):
    rows = [("a", n, value) for n, value in enumerate([5.0, 5.0, 4.0, 4.0, 3.0])]
    ranked_df = top_n_per_group(
        create_local_df(spark, READING_COLUMNS, rows), ["key"], "value", top=2
    )
    assert_same_rows(ranked_df.select("time", "rank"), [(0, 1), (1, 1), (2, 2), (3, 2)])


def test_histogram_quantiles_match_nearest_rank_quantiles(spark):
    rng = random.Random(3)
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    samples = {
        size: sorted(rng.choices(range(40), k=size)) for size in (1, 2, 10, 11, 30, 500)
    }
    rows = [
        (size, value) for size, values in samples.items() for value in [*values, None]
    ]
    df = create_local_df(spark, {"size": "int", "value": "int"}, [*rows, (0, None)])
    expected = [
        (
            n,
            n + 1,
            n,
            float(mean(values)),
            *(values[math.ceil(q * n) - 1] for q in quantiles.values()),
        )
        for n, values in samples.items()
    ]
    summary_df = summarise_integer_column(df, ["size"], "value", quantiles)
    assert_same_rows(summary_df, [*expected, (0, 1, 0, None, None, None)])


def test_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node + 1) for node in range(37)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    edges_df = create_local_df(
        spark, {"node": "int", "successor": "int"}, chain + cycles
    )
    expected = [(node, 37, 37 - node) for node, _ in chain] + [
        (n, None, None) for n, _ in cycles
    ]
    assert_same_rows(resolve_successor_chains(edges_df), expected)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for char in source:
        prev_row, row = row, [row[0] + 1]
        for n, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[n + 1] + 1,
                    prev_row[n] + (char != target_char),
                )
            )
    return row[-1]


def test_fuzzy_match_agrees_with_brute_force(spark):
    rng = random.Random(4)
    names, candidates = (
        {"".join(rng.choices("AAÉ\U0001f600", k=rng.randrange(13))) for _ in range(150)}
        for _ in range(2)
    )
    expected = []
    for name in names:
        pairs = [(edit_distance(name, other), other) for other in candidates]
        matches = [
            (d, other)
            for d, other in pairs
            if name and 4 * d <= max(len(name), len(other))
        ]
        expected += [(name, other, distance) for distance, other in sorted(matches)[:1]]
    result_df = fuzzy_match_names(
        create_local_df(spark, {"name": "string"}, list(zip(names))),
        create_local_df(spark, {"candidate": "string"}, list(zip(candidates))),
    )
    assert_same_rows(result_df, expected)


def reference_haversine_km(
    lon_a: float, lat_a: float, lon_b: float, lat_b: float
) -> float:
    hav_lat, hav_lon = (
        math.sin(math.radians(d) / 2) ** 2 for d in (lat_b - lat_a, lon_b - lon_a)
    )
    haversine = (
        hav_lat
        + math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b)) * hav_lon
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


@pytest.mark.parametrize(
    "sparse_positions", [8, 1000], ids=["cubes cut", "cubes whole"]
)
def test_finds_neighbours_in_dense_areas_near_pole_and_across_antimeridian(
    spark, sparse_positions
):
    rng = random.Random(5)
    uniform = rng.uniform
    positions = [
        *[(rng.gauss(-74, 0.3), rng.gauss(40, 0.3)) for _ in range(300)],
        *[(uniform(-180, 180), uniform(89.4, 90)) for _ in range(40)],
        *[
            (rng.choice([-1, 1]) * uniform(179.5, 180), uniform(0, 0.5))
            for _ in range(40)
        ],
        *[(10.0, 10.0)] * 9,
        (50.0, -50.0),
    ]
    points = [(f"P{i}", *position) for i, position in enumerate(positions)]
    centres = points[::-4]
    expected = []
    for centre in centres:
        distances = [
            (reference_haversine_km(*centre[1:], *p[1:]), p[0])
            for p in points
            if p is not centre
        ]
        neighbours = [(km, ident) for km, ident in distances if km <= 50]
        km, ident = min(neighbours, default=(None, None))
        expected.append((*centre, len(neighbours), ident, km))

    schema = {"ident": "string", "longitude": "double", "latitude": "double"}
    dfs = (create_local_df(spark, schema, rows) for rows in (centres, points))
    assert_same_rows(
        find_neighbours_within_radius(*dfs, 50, sparse_positions), expected
    )
