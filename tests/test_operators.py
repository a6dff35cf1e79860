"""Tests for the generic operators against brute force, on both small- and large-data code paths."""

import random
import statistics
from itertools import combinations, pairwise
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tenderlake.operators.components import connected_components, assign_components
from tenderlake.operators.edit_distance import find_similar_pairs
from tenderlake.operators.ordered import OrderedGroups
from tenderlake.operators.phrases import find_phrases
from tenderlake.operators.ranking import top_n, top_n_with_ties, median_bounds
from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize, temporary_snapshots
from tenderlake.session import run_concurrently, overridden, new_scratch_path
from tests.rows import create_df, values

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(None, "none")] * 9 + [(1, "one")] * 20),
        (
            "left",
            [(None, "none")] * 9 + [(1, "one")] * 20 + [(2, None)] * 7 + [(3, None)],
        ),
        ("semi", [(None,)] * 9 + [(1,)] * 20),
        ("anti", [(2,)] * 7 + [(3,)]),
    ],
)
def test_skew_join_does_not_lose_or_duplicate_rows(either_size, how, expected):
    df = create_df("key int", [(1,)] * 20 + [(None,)] * 9 + [(2,)] * 7 + [(3,)])
    lookup_df = create_df(
        "key int, fact string", [(1, "one"), (None, "none"), (4, "four")]
    )
    assert values(skew_join(df, lookup_df, ["key"], how)) == expected


def test_hot_key_is_spread_across_partitions(spark, as_if_large):
    df = spark.range(6_000).withColumn("key", F.when(F.col("id") % 2 == 0, F.col("id")))
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_join(df, df.select("key").distinct(), ["key"])
        numbered_df = (
            OrderedGroups.of(df, ["key"], ["id"]).sum_before(earlier=F.lit(1)).rows
        )
        for result in (joined_df, numbered_df.where("earlier >= 0")):
            assert (
                max(values(result.groupBy(F.spark_partition_id()).count(), "count"))
                < 2_000
            )


def test_running_aggregates_carry_across_slices(either_size):
    rng = random.Random(1)
    keys = ["hot"] * 150 + [None] * 60 + ["a", "a", "b"]
    rows = [
        (key, time, rng.choice([None, *range(-50, 50)]))
        for time, key in enumerate(keys)
    ]
    value = F.col("value")
    groups = OrderedGroups.of(
        create_df("key string, time int, value int", rng.sample(rows, len(rows))),
        ["key"],
        ["time"],
    )
    result = (
        groups.sum_before(total=value).max_before(top=value).min_after(low=value).rows
    )

    def compute_expected(key, time):
        before = [v for k, t, v in rows if k == key and t < time and v is not None]
        after = [v for k, t, v in rows if k == key and t > time and v is not None]
        return time, sum(before), max(before, default=None), min(after, default=None)

    assert values(result, "time", "total", "top", "low") == [
        compute_expected(k, t) for k, t, _ in rows
    ]


def test_median_bounds_are_exact(either_size):
    rng = random.Random(2)
    groups = {
        None: [7.0],
        "apart": [-1e300, 1e-300],
        "close": [1 + rng.random() / 1e6 for _ in range(200)],
        "ties": [float(rng.randint(-2, 2)) for _ in range(100)],
        "wide": [rng.lognormvariate(10, 3) for _ in range(301)],
    }
    df = create_df(
        "key string, x double",
        [(k, x) for k, xs in groups.items() for x in [*xs, None]],
    )
    assert values(median_bounds(df, ["key"], F.col("x"))) == [
        (key, statistics.median_low(xs), statistics.median_high(xs))
        for key, xs in groups.items()
    ]


@pytest.mark.parametrize("count", [0, 2, 5, 9])
def test_top_n_breaks_ties_by_later_columns_and_sorts_nulls_last(count):
    sorted_rows = [(1, 9), (2, 1), (2, 2), (2, None), (None, 0), (None, None)]
    result = top_n(create_df("a int, b int", sorted_rows[::-1]), ["a", "b"], count)
    assert [tuple(row) for row in result.collect()] == sorted_rows[:count]


def test_ties_share_a_rank_and_are_all_kept():
    df = create_df("key int, x int", [(None, x) for x in (9, 7, 7, 7, 5)] + [(1, 5)])
    assert values(top_n_with_ties(df, ["key"], "x", 3)) == [
        *[(None, 7, 2)] * 3,
        (None, 9, 1),
        (1, 5, 1),
    ]


def test_connected_components_handles_paths_stars_and_self_loops():
    shuffled = random.Random(3).sample(range(100, 160), 60)
    components = [list(range(70)), shuffled]
    edges = [edge for nodes in components for edge in pairwise(nodes)]
    edges += [(299, leaf) for leaf in range(200, 299)] + [(500, 500), (1, 0)]
    components.append(list(range(200, 300)))
    expected = sorted(
        (n, min(nodes)) for nodes in components for n in nodes if n != min(nodes)
    )
    assert values(connected_components(create_df("a long, b long", edges))) == expected


def test_assign_components_sums_per_component_and_keeps_singletons(as_if_large):
    links = [(n, "crowd") for n in range(1, 20)] + [
        (19, "bridge"),
        (20, "bridge"),
        (21, "own"),
    ]
    members_df = create_df("member long", [(n,) for n in range(1, 23)])
    result = assign_components(
        members_df, create_df("member long, link string", links), size=F.lit(1)
    )
    assert values(result) == [
        *[(n, 1, 20) for n in range(1, 21)],
        (21, 21, 1),
        (22, 22, 1),
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("crowd_size", [0, 4, 1_000])
def test_similar_pairs_match_brute_force(crowd_size):
    rng = random.Random(4)
    suffixes = ["".join(rng.choices("ABÇ", k=rng.randint(0, 8))) for _ in range(150)]
    towns = {
        None: sorted(set(suffixes)),
        "x": sorted({f"PREFEITURA{suffix}" for suffix in suffixes} | {"A"}),
    }
    df = create_df(
        "town string, name string",
        [(t, n) for t, names in towns.items() for n in names],
    )
    result = find_similar_pairs(df, ["town"], "name", crowd_size)
    assert values(result, "town", "a.name", "b.name", "distance") == [
        (town, a, b, distance)
        for town, names in towns.items()
        for a, b in combinations(names, 2)
        if (distance := edit_distance(a, b)) <= 2
    ]


def test_phrases_match_whole_adjacent_words_anywhere_in_text():
    texts = [
        "item " * 20_000 + "ÁGUA, mineral",
        "água não mineral",
        "aguardente",
        "",
        None,
    ]
    phrases = ["agua-Mineral", "água", ".*", "", None]
    result = find_phrases(
        create_df("text int, body string", list(enumerate(texts))),
        "body",
        create_df("term int, phrase string", list(enumerate(phrases))),
        "phrase",
    )
    assert values(result) == [(0, 0), (0, 1), (1, 1)]


def test_only_snapshots_created_inside_context_are_deleted(spark):
    def create_snapshot_files():
        return [
            Path(urlparse(uri).path) for uri in materialize(spark.range(9)).inputFiles()
        ]

    outer_files = create_snapshot_files()
    with temporary_snapshots():
        [inner_files] = run_concurrently(spark, create_snapshot_files)
        assert all(file.exists() for file in inner_files)
    assert all(file.exists() for file in outer_files) and not any(
        file.exists() for file in inner_files
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "a")
    second = new_scratch_path(spark, "a")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "a")
