"""Live model monitoring, with automatic retraining when the model stops outperforming the baseline."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from quartercast.config import TreeSettings
from quartercast.functions.errors import mae
from quartercast.functions.quarters import quarters_after
from quartercast.models.base import Predictor
from quartercast.models.linear import LinearRule
from quartercast.models.trees import TreeModel, fit_trees
from quartercast.operators.evaluation import score
from quartercast.operators.features import LEAK_FREE_FEATURES, build_leak_free_examples
from quartercast.panel import QUARTERLY
from quartercast.plans.upkeep import RevisedPrices
from quartercast.sources.files import Folder, RemovableFolder
from quartercast.sources.stored import BatchLog
from quartercast.streaming.prices import RevisionJob
from quartercast.workspace import intermediate_tables, materialize_with_count

_SCORES_SCHEMA = (
    "batch_id bigint, model_version int, revision_id bigint, region_name string, period_dt date, "
    "price double, prediction double, baseline double"
)
_DECISIONS_SCHEMA = (
    "batch_id bigint, model_version int, n_scored bigint, mae double, baseline_mae double, "
    "retrained boolean, next_model_version int, stored_before date"
)


class RetrainingJob(RevisionJob):
    """Scores each newly effective price with the current model, before any model is trained on it.

    If a batch has at least ``min_rows`` such prices and the model's MAE is not below the baseline's, a new
    version is trained on all current prices, saved, and used from the next batch on. The switch is committed
    by the batch's row in the decision log, so an interruption before that point loses nothing.

    Revisions are applied on top of the optional ``stored`` quarterly price history. To prevent look-ahead bias in
    backfills, a historical quarter is loaded only once the feed has passed the next quarter, when it is published.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stored: DataFrame | None = None,
        min_rows: int = 20,
        settings: TreeSettings = TreeSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self.stored = stored
        self.min_rows = max(min_rows, 1)
        self.settings = settings
        self._prices = RevisedPrices(spark, f"{folder}/prices")
        self._scores = BatchLog(spark, f"{folder}/scores", _SCORES_SCHEMA)
        self._decisions = BatchLog(spark, f"{folder}/decisions", _DECISIONS_SCHEMA)
        self._models = Folder(spark, f"{folder}/models")
        self._loaded: dict[int, TreeModel] = {}

    def initialise(self, feed_start: datetime.date | None = None) -> None:
        """Train version 0 on the stored prices available as of ``feed_start``, or on all of them by default.

        Call this before the first run. If it is skipped or there are too few prices, version 0 is the baseline.
        """
        self._load_stored(
            None, quarters_after(lit(feed_start or datetime.date.max), -1)
        )
        self._fit_version(0)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._decisions.has_batch(batch_id):
            return
        version, previous_cutoff = self._state_before(batch_id)
        batch_cutoff = quarters_after(F.max(self.arrival_column), -1)
        history_cutoff = batch_df.agg(
            greatest(batch_cutoff, lit(previous_cutoff))
        ).first()[0]
        if history_cutoff != previous_cutoff:
            self._load_stored(previous_cutoff, lit(history_cutoff))

        # Log scores before applying the batch, since a retry would treat already applied prices as duplicates.
        metadata = {"batch_id": lit(batch_id), "model_version": lit(version)}
        new_examples = build_leak_free_examples(
            self._prices.preview(batch_df), QUARTERLY
        ).filter("is_new")
        scored = self._scores.append(
            score(new_examples, self.model(version)).withColumns(metadata), batch_id
        )
        self._prices.apply(batch_df)
        metrics = scored.agg(
            count("*").alias("n_scored"),
            mae("price", "prediction").alias("mae"),
            mae("price", "baseline").alias("baseline_mae"),
        )

        n_scored, model_mae, baseline_mae = metrics.first()
        should_retrain = n_scored >= self.min_rows and model_mae >= baseline_mae
        if should_retrain:
            version += 1
            self._fit_version(version)
        decision = {
            "retrained": lit(should_retrain),
            "next_model_version": lit(version),
        }
        decision["stored_before"] = lit(history_cutoff).cast("date")
        self._decisions.append(metrics.withColumns({**metadata, **decision}), batch_id)

    def result(self) -> DataFrame:
        """Return the decision log: one row per batch with the model MAE, baseline MAE and ``retrained`` flag."""
        return self._decisions.read()

    def scores(self) -> DataFrame:
        """Return every scored price with the model version that scored it."""
        return self._scores.read()

    def model(self, version: int) -> Predictor:
        if version == 0 and not self._models.has("0.json"):
            return LinearRule({"lag_1": 1})
        if version not in self._loaded:
            model_folder = self._models.read_json(f"{version}.json")["folder"]
            with intermediate_tables(keep=True):
                self._loaded = {
                    version: TreeModel.load(
                        self.spark, f"{self._models.path}/{model_folder}"
                    )
                }
        return self._loaded[version]

    def _state_before(self, batch_id: int) -> tuple[int, datetime.date | None]:
        """Return the model version and the exclusive cutoff quarter of the loaded history at the start of the batch."""
        if not batch_id:
            return 0, None
        return (
            self._decisions.read_batch(batch_id - 1)
            .select("next_model_version", "stored_before")
            .first()
        )

    def _load_stored(self, start: datetime.date | None, end: Column) -> None:
        if self.stored is not None:
            history = self.stored.filter(col("period_dt") < end)
            self._prices.load(
                history.filter(col("period_dt") >= start) if start else history
            )

    def _fit_version(self, version: int) -> None:
        """Train and save a version if missing. Its pointer file is written last, so a partial save is never loaded."""
        if self._models.has(f"{version}.json"):
            return
        examples, n_examples = materialize_with_count(
            build_leak_free_examples(self._prices.read(), QUARTERLY)
        )
        if n_examples:
            folder = RemovableFolder(
                self.spark, self._models.path, f"version-{version}"
            )
            fit_trees(examples, LEAK_FREE_FEATURES, QUARTERLY, self.settings).save(
                folder.path
            )
            self._models.publish_json(f"{version}.json", {"folder": folder.name})
