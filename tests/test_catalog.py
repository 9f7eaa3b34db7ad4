import pytest

from quartercast.queries.catalog import all_queries, main
from quartercast.queries.series import panel_gaps
from tests.support import assert_same_rows


def test_help_lists_every_query_with_description(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    listing = capsys.readouterr().out.split("queries:\n")[1]
    assert list(dict(line.split(maxsplit=1) for line in listing.splitlines())) == list(
        all_queries()
    )


def test_cli_runs_query_by_name(spark, odd_dir, tmp_path):
    main(["panel_gaps", odd_dir, f"--output={tmp_path}/gaps"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/gaps"), panel_gaps(spark, odd_dir))
