from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quartercast.workspace import (
    unique_path,
    intermediate_tables,
    materialize,
    materialize_with_metrics,
    shared_folder,
)


def fake_cluster_session(conf: dict):
    context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_unique_paths_use_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = unique_path(session, "step")
    second_path = unique_path(session, "step")
    assert first_path.startswith("hdfs:///shared/quartercast/app-1/step-")
    assert first_path != second_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(fake_cluster_session({}))


@pytest.mark.parametrize(("n_rows", "largest"), [(5, 4), (0, None)])
def test_metrics_are_collected_during_write(spark, n_rows, largest):
    df = spark.range(10).distinct().filter(col("id") < n_rows)
    materialized_df, metrics = materialize_with_metrics(
        df, n_rows=count("*"), largest=F.max("id")
    )
    assert metrics == {"n_rows": n_rows, "largest": largest}
    assert materialized_df.count() == n_rows


def test_only_temporary_tables_are_deleted_on_context_exit(spark):
    def materialize_file() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    existing_file = materialize_file()
    with intermediate_tables(keep=False):
        with intermediate_tables(keep=True):
            retained_file = materialize_file()
        temp_file = materialize_file()
    assert (
        existing_file.exists()
        and retained_file.exists()
        and not temp_file.parent.exists()
    )
