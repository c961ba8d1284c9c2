import math
import random
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lag,
    last,
    lead,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from stridelake.operators import ordered
from stridelake.operators.blocks import apply_to_blocks
from stridelake.operators.components import label_components
from stridelake.operators.dedup import keep_first, keep_last
from stridelake.operators.joins import asof_join, join_across_owners
from stridelake.operators.masks import to_bitmasks, explode_masks, subtract_masks
from stridelake.operators.membership import KeySet
from stridelake.operators.neighbours import nearest_neighbours
from stridelake.operators.proximity import cluster_nearby_points
from stridelake.operators.quantiles import exact_quantiles
from stridelake.operators.shape import conform_to_schema, empty_frame, union_relaxed
from stridelake.operators.similar_sets import SetIndex
from stridelake.schemas import DOUBLE, LONG, STRING, struct_of
from stridelake.session import session_defaults
from tests import plain
from tests.builders import NOON, make_df
from tests.compare import assert_rows, collect_sorted_rows


def test_deduplication_keeps_entire_rows_and_groups_null_keys(spark):
    rows = [(1, "a", 2, 5), (1, "b", 0, None), (None, "a", 0, 6), (None, "a", 1, 7)]
    duplicates_df = make_df(
        spark, "key long, file string, position int, value int", rows
    )
    assert_rows(
        keep_last(duplicates_df, ["key"], ["file", "position"]), [rows[1], rows[3]]
    )
    assert_rows(
        keep_first(duplicates_df, ["key"], ["file", "position"]), [rows[0], rows[2]]
    )


def test_conform_to_schema_reorders_casts_adds_and_drops_columns(spark):
    schema = struct_of(b=DOUBLE, missing=STRING, a=LONG)
    conformed_df = conform_to_schema(
        make_df(spark, "a int, b string, extra int", [(1, "1.5", 9)]), schema
    )
    assert conformed_df.dtypes == empty_frame(spark, schema).dtypes
    assert_rows(conformed_df, [(1.5, None, 1)])


def test_relaxed_union_widens_numeric_types_and_falls_back_to_string(spark):
    left_df = make_df(spark, "a int, b int", [(1, 2)])
    right_df = make_df(spark, "b string, a double, c long", [("x", 0.5, 3)])
    assert_rows(union_relaxed([left_df, right_df]), [(1.0, "2", None), (0.5, "x", 3)])


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(1)
    rows = [
        (key, position, rng.choice([None, None, *range(-3, 9)]))
        for key, count in [(1, 300), (2, 9), (3, 1), (None, 30)]
        for position in rng.sample(range(-200, 400), count)
    ]
    return make_df(spark, "key long, at long, value long", rows)


def per_key_window():
    return Window.partitionBy("key").orderBy("at")


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_chunked_scan_matches_unchunked_window(series, width):
    value = col("value")
    key_window = per_key_window()
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    scanned_df = ordered.ChunkedWindow(["key"], ["at"]).scan(
        series.withColumn("chunk", floor(col("at") / width)),
        previous=ordered.lag_value("value"),
        following=ordered.lead_value("value"),
        highest=ordered.max_before(value),
        before=ordered.sum_before(value),
        after=ordered.sum_after(value),
        latest=ordered.latest_before(col("at") % 9 == 0, ["at", "value"], by="at"),
    )
    expected_df = series.select(
        "*",
        lag(value).over(key_window),
        lead(value).over(key_window),
        F.max(value).over(preceding_window),
        zeroifnull(F.sum(value).over(preceding_window)),
        zeroifnull(
            F.sum(value).over(key_window.rowsBetween(1, Window.unboundedFollowing))
        ),
        last(when(col("at") % 9 == 0, struct("at", "value")), True).over(
            preceding_window
        ),
    )
    assert_rows(scanned_df.drop("chunk"), collect_sorted_rows(expected_df))


def test_even_chunks_split_skewed_key_in_order(spark, many_tasks):
    skewed_df = spark.range(8000).withColumns({"key": col("id") < 7000, "day": lit(1)})
    chunked_df = ordered.ChunkedWindow(["key"], ["day", "id"]).in_even_chunks(skewed_df)
    chunks = chunked_df.sort("key", "id").toPandas().chunk
    assert chunks.is_monotonic_increasing and chunks.value_counts().max() < 2000


def test_runs_are_numbered_and_aggregated_across_chunks(series):
    is_run_start = lag("at").over(per_key_window()).isNull() | col("value").eqNullSafe(
        0
    )
    flagged_df = series.withColumns(
        {"starts": is_run_start, "chunk": floor(col("at") / 7)}
    )
    runs_df = ordered.ChunkedWindow(["key"], ["at"]).collapse_runs(
        flagged_df, col("starts"), first=(F.min, col("at")), total=(F.sum, col("value"))
    )
    numbered_df = flagged_df.withColumn(
        "run", count_if("starts").over(per_key_window())
    )
    assert_rows(
        runs_df,
        collect_sorted_rows(
            numbered_df.groupBy("key", "run").agg(F.min("at"), F.sum("value"))
        ),
    )


@pytest.mark.parametrize("reach", [20, -3])
def test_margins_complete_window_frames_at_chunk_boundaries(series, reach):
    def add_rolling_sum(df, window):
        range_window = window.rangeBetween(*sorted([-reach, 0]))
        return df.withColumn("total", F.sum("value").over(range_window))

    chunked_df = ordered.with_margins(series, "at", 7, reach)
    summed_df = add_rolling_sum(
        chunked_df, ordered.ChunkedWindow(["key"], ["at"]).within_chunk()
    )
    actual_df = summed_df.where("NOT is_margin").drop("chunk", "is_margin")
    assert_rows(
        actual_df, collect_sorted_rows(add_rolling_sum(series, per_key_window()))
    )


def test_asof_join_returns_entire_latest_row_regardless_of_age(spark):
    def make_ts(days=0, micros=0):
        return NOON + timedelta(days=days, microseconds=micros)

    matches = {
        None: None,
        make_ts(micros=-1): None,
        make_ts(): make_ts(),
        make_ts(1): make_ts(),
        make_ts(900): make_ts(2),
    }
    left_df = make_df(
        spark, "key long, t timestamp_ntz", [(2, make_ts()), *((1, t) for t in matches)]
    )
    states = [(1, make_ts(), 5), (1, make_ts(2), None), (1, None, 7)]
    right_df = make_df(spark, "key long, since timestamp_ntz, value int", states)
    expected = [
        (1, t, since, 5 if since == make_ts() else None) for t, since in matches.items()
    ]
    assert_rows(
        asof_join(left_df, right_df, ["key"], "t", "since"),
        [(2, make_ts(), None, None), *expected],
    )


def test_join_across_owners_skips_same_owner_pairs_on_skewed_key(spark):
    skewed_df = spark.range(200_000).select(
        lit(1).alias("cell"), (col("id") == 0).cast("int"), "id"
    )
    sides = [skewed_df.toDF("cell", f"owner_{side}", side) for side in "ab"]
    assert join_across_owners(*sides, ["cell"], "owner_a", "owner_b").count() == 199_999


def test_exact_quantiles_interpolate_and_count_ties(spark, many_tasks):
    rng = random.Random(2)
    groups = {
        "mixed": [rng.choice([0.0, 5.0, rng.uniform(-1e6, 1e6)]) for _ in range(500)],
        None: [1.0, 1.0000001, 4.0],
        "one": [-2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {"low": 0.0, "third": 1 / 3, "most": 0.95, "top": 1.0}
    actual_df = exact_quantiles(
        make_df(spark, "key string, v double", rows), ["key"], "v", probabilities
    )
    expected = [
        (
            key,
            len(values),
            *np.quantile(values, [*probabilities.values()]),
            np.mean(values),
        )
        for key, values in groups.items()
    ]
    assert_rows(actual_df, expected)


def test_blocks_stay_intact_across_arrow_batches(spark):
    def summarize_block(id):
        return {"rows": [len(id)], "misplaced": [int((np.diff(id) != 1).sum())]}

    df = spark.range(2**16 - 1).withColumn("block", length(F.bin(col("id") + 1)))
    actual_df = apply_to_blocks(
        df, ["block"], "id", summarize_block, struct_of(rows=LONG, misplaced=LONG)
    )
    assert_rows(actual_df, [(bits + 1, 2**bits, 0) for bits in range(16)])


def labelled(groups):
    min_node_by_group = {
        id(group): min(group) for group in {id(g): g for g in groups.values()}.values()
    }
    return [
        (node, min_node_by_group[id(group)], len(group))
        for node, group in groups.items()
    ]


def test_connected_components_handle_long_chain_and_hub_across_partitions(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(3000)] + [
        (-1, -leaf) for leaf in range(1, 500)
    ]
    edges += [tuple(rng.sample(range(4000, 5000), 2)) for _ in range(450)]
    nodes = range(-500, 5000)
    weights_df = make_df(spark, "node long, weight long", [(node, 1) for node in nodes])
    edges_df = make_df(spark, "a long, b long", edges).repartition(16)
    actual_df = label_components(weights_df, edges_df, edges_per_task=100)
    assert_rows(actual_df.drop("weight"), labelled(plain.components(nodes, edges)))


def test_proximity_clustering_is_exact_even_between_dense_clusters(spark):
    rng = random.Random(4)

    def make_dense_cluster(scope, x):
        return [
            (scope, x + rng.uniform(0, 3), rng.uniform(0, 3), 0.0) for _ in range(150)
        ]

    locations = [(0, *(rng.uniform(-45, 45) for _ in range(3))) for _ in range(400)]
    for scope, gap in [(1, 9.999999), (2, 10.000001)]:
        boundary_points = [(scope, 3.1, 1.0, 0.0), (scope, 3.1 + gap, 1.0, 0.0)]
        locations += (
            make_dense_cluster(scope, 0)
            + make_dense_cluster(scope, 13.2)
            + boundary_points * 70
        )
    points = [(point_id, *location) for point_id, location in enumerate(locations)]
    edges = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if a[1] == b[1] and math.dist(a[2:], b[2:]) <= 10
    ]
    points_df = make_df(
        spark, "id long, scope long, x double, y double, z double", points
    )
    actual_df = cluster_nearby_points(points_df, "scope", "id", hop=10).drop("scope")
    assert_rows(actual_df, labelled(plain.components(range(len(points)), edges)))


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 5)])
def test_set_index_matches_brute_force_jaccard_pairs_and_groups(spark, threshold):
    rng = random.Random(5)
    sets = [set(rng.sample(range(-14, 14), rng.randint(3, 12))) for _ in range(400)]
    sets += [sets[0]] * 3 + [
        set(range(60_000 + offset, 75_000 + offset)) for offset in (0, 5000, 10_001)
    ]
    pairs = [
        (a, b, intersection_size, intersection_size / union_size)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if (intersection_size := len(left & right))
        >= threshold * (union_size := len(left) + len(right) - intersection_size)
    ]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    index = SetIndex.build(
        make_df(spark, "id long, item long", members + members[:9]), threshold
    )
    assert_rows(index.pairs(), pairs)
    groups = plain.components(range(len(sets)), [pair[:2] for pair in pairs])
    assert_rows(index.groups().drop("size"), labelled(groups))


def test_nearest_neighbours_are_exact_across_blocks_ties_and_duplicates(spark):
    rng = random.Random(6)
    locations = [
        ("big", rng.randrange(4) / 9, rng.gauss(0, 1) ** 3) for _ in range(900)
    ]
    locations += [("big", 0.0, 0.0)] * 40 + [
        ("pair", 0.0, 0.0),
        ("pair", 3.0, 4.0),
        ("one", 0.0, 0.0),
    ]
    points = [(point_id, *location) for point_id, location in enumerate(locations)]
    points_df = make_df(spark, "id long, g string, x double, y double", points)
    actual_df = nearest_neighbours(points_df, ["g"], ["x", "y"], count=3, block_rows=25)

    def compute_distance(a, b):
        return math.dist(locations[a][1:], locations[b][1:])

    expected = []
    for a, (group, *_) in enumerate(locations):
        distances = [
            compute_distance(a, b)
            for b, location in enumerate(locations)
            if location[0] == group and b != a
        ]
        expected += [
            (a, rank, distance)
            for rank, distance in enumerate(sorted(distances)[:3], start=1)
        ]
    assert_rows(actual_df.drop("neighbour_id"), expected)
    distance_by_pair = {
        (a, b): distance for a, _, b, distance in collect_sorted_rows(actual_df)
    }
    assert len(distance_by_pair) == len(expected)
    assert all(
        a != b and math.isclose(distance, compute_distance(a, b))
        for (a, b), distance in distance_by_pair.items()
    )


@pytest.mark.parametrize(
    ("threshold", "max_blocks"), [("10m", 1), ("-1", 1), ("-1", 1000)]
)
def test_key_set_is_exact_even_with_saturated_filter(spark, threshold, max_blocks):
    rows = [(i or None, f"n{i % 7}" if i % 5 else None, i) for i in range(-1000, 1000)]
    matching_rows = [row for row in rows if row[2] % 3 == 0]
    keys_df = make_df(
        spark,
        "id long, name string",
        [*matching_rows, *matching_rows, (5000, "absent")],
    )
    df = make_df(spark, "id int, name string, payload long", rows)
    with session_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        key_set = KeySet(keys_df, max_blocks)
        empty_key_set = KeySet(keys_df.limit(0))
        assert_rows(key_set.select(df), matching_rows)
        assert_rows(key_set.reject(df), set(rows) - set(matching_rows))
        assert (empty_key_set.select(df).count(), empty_key_set.reject(df).count()) == (
            0,
            len(rows),
        )


def test_bitmasks_support_full_int64_range(spark):
    numbers = [-(1 << 63), -65, -1, 0, 63, 63, 64, (1 << 63) - 1]
    excluded = [-1, 64, 700]
    masks = [
        to_bitmasks(make_df(spark, "seq long", zip(values)), "seq")
        for values in (numbers, excluded)
    ]
    assert_rows(
        explode_masks(subtract_masks(*masks), "seq"), zip(set(numbers) - set(excluded))
    )
