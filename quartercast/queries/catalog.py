"""Look up the built-in queries by name and run one from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quartercast.queries import (
    accuracy,
    areas,
    extracts,
    forecasts,
    runs,
    series,
    steps,
    streams,
    trees,
    updates,
)
from quartercast.session import start_session

_QUERY_MODULES = (
    runs,
    extracts,
    series,
    forecasts,
    accuracy,
    trees,
    updates,
    streams,
    areas,
    steps,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    queries = all_queries()
    help_lines = (
        f"  {name:<26}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m quartercast.queries",
        description="Run a ready-made query on a folder of Parquet tables.",
        epilog="\n".join(["queries:", *help_lines]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries, metavar="query", help="one of the names below"
    )
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    options = parser.parse_args(argv)

    result = queries[options.query](start_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
