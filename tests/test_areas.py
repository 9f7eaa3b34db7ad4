import random

import numpy as np
import pytest

from quartercast.operators.hierarchy import build_ancestor_chains
from quartercast.operators.linkage import find_connected_components
from quartercast.operators.reconciliation import reconcile
from quartercast.queries.areas import forecast_reconciliation
from tests.support import assert_same_rows, quarter, table, collect_tuples

AREAS_SCHEMA = "region_code string, region_name string, parent_code string, area_level string, dwellings bigint"
FORECAST_SCHEMA = "region_name string, period_dt date, yhat double"


def test_finds_connected_components_in_path_star_and_cycle_graphs(spark, at_any_size):
    nodes = random.Random(8).sample(range(1000), 330)
    path = nodes[:24]
    star = nodes[24:324]
    cycle = nodes[324:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        find_connected_components(
            table(spark, [*edges, *edges, (5, None)], "a int, b int")
        ),
        expected,
    )


def test_ancestor_chains_terminate_on_long_cycle(spark):
    length = 70
    areas_df = table(
        spark,
        [(str(n), "", str((n + 1) % length), "", 1) for n in range(length)],
        AREAS_SCHEMA,
    )
    expected = {
        str(n): [str((n + hops) % length) for hops in range(length)]
        for n in range(length)
    }
    assert dict(collect_tuples(build_ancestor_chains(areas_df))) == expected


def test_reconciliation_matches_least_squares_solution(spark):
    # Area code -> (declared parent, dwellings, base forecast).
    register = {
        "country": ("province", 100, 200.0),
        "province": ("country", 60, None),
        "city": ("country", 30, 320.0),
        "east": ("province", 10, 100.0),
        "west": ("province", 40, 150.0),
        "centre": ("city", 5, 400.0),
        "suburb": ("city", 15, 260.0),
        "empty": ("city", 0, 999.0),
        "unknown": ("city", 7, None),
        "island": ("island", 5, 80.0),
        "harbour": ("island", 2, 90.0),
        "orphan": ("unlisted", None, 55.0),
    }
    areas_df = table(
        spark,
        [
            (code, code, parent_code, "", dwellings)
            for code, (parent_code, dwellings, _) in register.items()
        ],
        AREAS_SCHEMA,
    )
    base_forecasts = {code: yhat for code, (*_, yhat) in register.items() if yhat}
    forecast_df = table(
        spark,
        [(code, quarter(0), base_forecasts[code]) for code in base_forecasts],
        FORECAST_SCHEMA,
    )

    leaves = ["east", "west", "centre", "suburb", "empty", "harbour", "orphan"]
    leaf_weights = dict(zip(leaves, np.eye(len(leaves))))
    children_by_parent = {
        "province": ["east", "west"],
        "city": ["centre", "suburb"],
        "island": ["harbour"],
    }
    for parent, children in (
        children_by_parent | {"country": ["province", "city"]}
    ).items():
        leaf_weights[parent] = np.average(
            [leaf_weights[code] for code in children],
            0,
            [register[code][1] for code in children],
        )
    solution = np.linalg.lstsq(
        [leaf_weights[code] for code in base_forecasts],
        list(base_forecasts.values()),
        rcond=None,
    )[0]

    reconciled_df = reconcile(areas_df, forecast_df).select(
        "region_code", "base_yhat", "reconciled_yhat"
    )
    assert_same_rows(
        reconciled_df,
        [
            (code, base_forecasts.get(code), weights @ solution)
            for code, weights in leaf_weights.items()
        ],
    )


def test_reconciles_deep_hierarchy_in_fewer_jobs_than_levels(spark):
    rng, depth = random.Random(6), 200
    parents = {n: n - 1 for n in range(depth)} | {
        depth + n: rng.randrange(depth) for n in range(30)
    }
    dwellings, base_forecasts = (
        {n: rng.randint(1, 99) for n in parents} for _ in range(2)
    )
    areas_df = table(
        spark,
        [(str(n), str(n), str(parents[n]), "", dwellings[n]) for n in parents],
        AREAS_SCHEMA,
    )
    forecast_df = table(
        spark,
        [(str(n), quarter(0), float(base_forecasts[n])) for n in parents],
        FORECAST_SCHEMA,
    )

    leaves = [n for n in parents if n not in parents.values()]
    leaf_weights = dict(zip(leaves, np.eye(len(leaves))))
    for parent in sorted(set(parents) - set(leaves), reverse=True):
        children = [n for n in parents if parents[n] == parent]
        leaf_weights[parent] = np.average(
            [leaf_weights[n] for n in children], 0, [dwellings[n] for n in children]
        )
    solution = np.linalg.lstsq(
        [leaf_weights[n] for n in base_forecasts],
        list(base_forecasts.values()),
        rcond=None,
    )[0]

    spark.sparkContext.setJobGroup("chain", "")
    reconciled_rows = collect_tuples(
        reconcile(areas_df, forecast_df).select("region_code", "reconciled_yhat")
    )
    spark.sparkContext.setJobGroup("", "")
    assert_same_rows(
        reconciled_rows,
        [(str(n), weights @ solution) for n, weights in leaf_weights.items()],
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < depth


def test_reconciled_parent_equals_weighted_average_of_children(spark, data_root):
    result_pdf = (
        forecast_reconciliation(spark, str(data_root / "sf0.01")).toArrow().to_pandas()
    )
    reconciled = result_pdf.set_index(["region_code", "period_dt"]).reconciled_yhat
    children_by_parent = result_pdf[result_pdf.dwellings > 0].groupby(
        ["parent_code", "period_dt"]
    )
    assert reconciled.index.is_unique
    assert children_by_parent.ngroups == (result_pdf.n_children > 0).sum() > 0
    for parent, children in children_by_parent:
        assert reconciled[parent] == pytest.approx(
            np.average(children.reconciled_yhat, weights=children.dwellings)
        )
