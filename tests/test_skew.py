"""Check that skew-handling operators split oversized groups and match the results of their standard equivalents."""

import datetime
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lag,
    lead,
    row_number,
    spark_partition_id,
)

from quartercast.config import MAX_BROADCAST_BYTES, FeatureSpec
from quartercast.operators.holdout import split_history
from quartercast.operators.lookup import LookupTable
from quartercast.operators.ordered import OrderedGroups
from quartercast.operators.quantiles import compute_exact_quantiles
from quartercast.panel import Panel
from quartercast.workspace import materialize
from tests.support import assert_same_rows, plan_of, settings, table

N_ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with two hot keys (one null), many duplicate timestamps and non-uniformly distributed IDs."""
    rng = random.Random(3)
    keys = (
        ["hot"] * 30
        + [None] * 12
        + ["warm"] * 4
        + [f"{letter} cold" for letter in "abcijkxyz"]
    )
    timestamps = [
        datetime.datetime(2024, 1, 1, microsecond=n)
        for n in [*range(40), *[7, 39] * 20]
    ]
    rows = [
        (rng.choice(keys), rng.choice(timestamps), n**5, rng.randrange(100))
        for n in range(N_ROWS)
    ]
    return materialize(
        table(spark, rows, "key string, at timestamp_ntz, id bigint, amount int")
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "one_group"])
def test_split_groups_match_standard_window(skewed, as_if_huge, keys):
    groups = OrderedGroups.balanced(skewed, keys, ["at", "id"])
    assert groups.cuts is not None
    actual = (
        groups.shift("id", {"back_1": 1, "back_9": 9, "ahead_2": -2})
        .transform(lambda df: df.filter("amount < 90"))
        .running_sum("so_far", col("amount"))
        .running_mean("mean", col("amount"))
        .recency_rank("rank")
    )

    window = Window.partitionBy(*keys).orderBy("at", "id")
    shifted = skewed.select(
        "*",
        *(lag("id", offset).over(window) for offset in (1, 9)),
        lead("id", 2).over(window),
    )
    rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("at"), "id"))
    running_aggs = F.sum("amount").over(window), avg("amount").over(window)
    expected = shifted.filter("amount < 90").select("*", *running_aggs, rank)
    assert_same_rows(actual.result(), expected)


def test_block_sizes_stay_under_twice_the_target(skewed, as_if_huge):
    block_sizes = (
        OrderedGroups.balanced(skewed, ["key"], ["at", "id"])
        .rows.groupBy("key", "_block")
        .count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] < 2 * N_ROWS / 32


def test_lags_and_rolling_means_spanning_blocks_match_standard_window(
    skewed, as_if_huge
):
    spec = FeatureSpec(lags=(65, 400), mean_over=100)
    actual = split_history(skewed, Panel(("key",), "at", "amount", ("id",)), spec=spec)

    window = Window.partitionBy("key").orderBy("at", "id")
    lags = {
        f"lag_{offset}": lag(col("amount").cast("double"), offset).over(window)
        for offset in (4, *spec.lags)
    }
    expected = skewed.withColumns(lags).withColumn(
        "roll_mean_100", avg("amount").over(window.rowsBetween(-100, -1))
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(desc("at"), "id"))
    columns = ("id", "lag_65", "lag_400", "roll_mean_100")
    assert_same_rows(
        actual.select(*columns, "rank_desc"),
        expected.dropna().filter("lag_4 <> 0").select(*columns, rank),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, at_any_size, how):
    labels = table(
        spark, [("hot", 1), ("a cold", 2), ("unused", 3)], "key string, label int"
    )
    assert_same_rows(
        LookupTable(labels, ["key"]).join(skewed, how, ["id"]),
        skewed.join(labels, "key", how),
    )


@pytest.mark.parametrize(("n_notes", "is_broadcast"), [(9, True), (11, False)])
def test_lookup_broadcast_depends_on_size_in_bytes(
    spark, skewed, as_if_huge, n_notes, is_broadcast
):
    notes = table(
        spark,
        [("hot", ["x" * 10_000] * n_notes), ("warm", None)],
        "key string, notes array<string>",
    )
    with settings(spark, {MAX_BROADCAST_BYTES.name: "100000"}):
        joined = LookupTable(notes, ["key"]).join(skewed, "left_semi", ["id"])
    assert ("SortMergeJoin" not in plan_of(joined)) == is_broadcast


def test_lookup_above_broadcast_threshold_uses_salted_join(spark, skewed, as_if_huge):
    joined = LookupTable(
        table(spark, [("hot", 1)], "key string, label int"), ["key"]
    ).join(skewed, "left", ["id"])
    assert "SortMergeJoin" in plan_of(joined)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = joined.groupBy(spark_partition_id()).agg(
            count("label").alias("hot_rows")
        )
        max_hot_rows, total_hot_rows = partition_counts.agg(
            F.max("hot_rows"), F.sum("hot_rows")
        ).first()
    assert max_hot_rows < 0.4 * total_hot_rows


def test_exact_quantiles_match_sort_based_reference(spark, at_any_size):
    rng = random.Random(5)
    groups = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(30_000)],
        "tied": [float(rng.choice([1, 1, 1, 2, 3])) for _ in range(5_000)],
        **{
            f"{n} values": [rng.random() for _ in range(n)]
            for n in (1, 2, 9, 10, 11, 30)
        },
    }
    df = table(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    probabilities = {"low": Fraction(1, 10), "high": Fraction(9, 10)}
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(p * len(values)) - 1]
                for p in probabilities.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(df, ["key"], "value", probabilities, "n"),
        expected,
        tolerance=0,
    )
