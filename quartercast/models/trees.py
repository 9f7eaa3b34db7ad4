"""A global gradient-boosted tree model shared by all series."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, xxhash64
from pyspark.sql.types import NumericType

from quartercast.config import FeatureSpec, TreeSettings
from quartercast.models.base import OUTPUTS
from quartercast.models.boosting import Booster
from quartercast.models.encoding import ENCODINGS, IndicatorEncoding, TargetEncoding
from quartercast.models.ensembles import as_mllib_model, extract_tree_nodes
from quartercast.models.leaf_bits import MAX_BIT_DEPTH, LeafBitmasks
from quartercast.models.teams import TaskGroupRunner
from quartercast.models.tree_shapley import tree_contributions
from quartercast.models.unrolling import build_unrolled_predictions
from quartercast.panel import HISTORY, Panel, require_columns
from quartercast.session import run_concurrently
from quartercast.sources.tables import literal_table
from quartercast.workspace import intermediate_tables, materialize

_VECTOR_COLUMN = "_inputs"
_INPUTS_SCHEMA = "features array<string>, keys array<string>, encoding string"
# Every task sends a full set of histograms for every tree level, so a task should not be too small.
_MIN_ROWS_PER_TASK = 20_000
_HISTOGRAM_COST_IN_ROWS = 30_000
_SAMPLER_COST_IN_ROWS = 2_500
_MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class TreeInputs:
    """The model inputs: numeric ``features`` and an optional ``encoding`` of the series key."""

    features: Sequence[str]
    encoding: TargetEncoding | IndicatorEncoding | None

    @property
    def values(self) -> Column:
        return (
            self.encoding.inputs(self.features)
            if self.encoding
            else array(*self.features).cast("array<double>")
        )

    def encode(self, df: DataFrame) -> DataFrame:
        if self.encoding is None or "series_seen" in df.columns:
            return df
        return self.encoding.transform(df, spread_by=_get_numeric_columns(df))

    def add_vector(self, df: DataFrame) -> DataFrame:
        return self.encode(df).withColumn(_VECTOR_COLUMN, array_to_vector(self.values))

    def of_training_rows(self, df: DataFrame, panel: Panel) -> DataFrame:
        """Add the ``inputs`` array column used for training."""
        encoded_df = (
            self.encoding.transform_training(df, panel) if self.encoding else df
        )
        return encoded_df.withColumn("inputs", self.values)


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble and its input encoding."""

    trees: GBTRegressionModel
    inputs: TreeInputs

    @property
    def features(self) -> Sequence[str]:
        return self.inputs.features

    @property
    def is_shallow(self) -> bool:
        """Whether the trees have few enough leaves to be scored by `LeafBitmasks`."""
        return self.trees.getMaxDepth() <= MAX_BIT_DEPTH

    @property
    def can_unroll(self) -> bool:
        return self.is_shallow

    @property
    def rereads_rows(self) -> bool:
        """Whether `prepare` scans its input more than once."""
        return (
            self.inputs.encoding is not None and self.inputs.encoding.known.rereads_rows
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the encoded series key if it is not already present."""
        return self.inputs.encode(df)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.trees.transform(self.inputs.add_vector(df)).drop(_VECTOR_COLUMN)

    def transform_in_bulk(self, df: DataFrame) -> DataFrame:
        """Add predictions like `transform`, at a lower cost per row for shallow trees.

        Each call uses a Python worker per task, so avoid chaining calls.
        """
        if not self.is_shallow:
            return self.transform(df)
        return self.prepare(df).select(
            "*", self._leaf_bits.predictions(self.inputs.values).alias("prediction")
        )

    def unroll(
        self,
        first_step_df: DataFrame,
        spec: FeatureSpec,
        horizon: int,
        **callbacks: Callable,
    ) -> DataFrame:
        """Add the outputs of all forecast steps to prepared rows.

        ``callbacks`` are passed to `build_unrolled_predictions`.
        """
        slot_groups = enumerate(self._owners(self.features))
        slots = {
            slot: self.features[group].lower()
            for slot, group in slot_groups
            if group < len(self.features)
        }
        outputs = build_unrolled_predictions(
            self._leaf_bits, self.inputs.values, slots, spec, horizon, **callbacks
        )
        return first_step_df.withColumn(OUTPUTS, outputs)

    def with_output(self, df: DataFrame, output: Column) -> DataFrame:
        """Add ``prediction`` like `transform`, using a precomputed model output."""
        return df.withColumn("prediction", output)

    def mae_by_tree_count(self, df: DataFrame) -> dict[int, float]:
        """Return the mean absolute error after each boosting iteration, computed in a single pass."""
        return dict(
            enumerate(
                self.trees.evaluateEachIteration(
                    self.inputs.add_vector(df), "absolute"
                ),
                1,
            )
        )

    def contributions(self, features: Sequence[str], baseline_df: DataFrame) -> Column:
        """Return a prepared row's Shapley values relative to the single row in ``baseline_df``.

        Values for ``features`` come first, followed by the value for the series key.
        """
        baseline = self.prepare(baseline_df).select(self.inputs.values).first()[0]
        nodes = extract_tree_nodes(baseline_df.sparkSession, self.trees)
        slot_players = self._owners(features)
        return tree_contributions(
            self.inputs.values, nodes, baseline, slot_players, len(features) + 1
        )

    def add_swap_effects(
        self, df: DataFrame, features: Sequence[str], swaps: Mapping[str, Column]
    ) -> DataFrame:
        """Apply ``swaps`` to prepared rows and add ``effects``, the prediction change from each swap in isolation.

        Effects for ``features`` come first, followed by the effect for the series key.
        """
        values = self.inputs.values
        effects = self._leaf_bits.swap_effects(
            col(_VECTOR_COLUMN), values, self._owners(features), len(features) + 1
        )
        return (
            df.withColumn(_VECTOR_COLUMN, values)
            .withColumns(dict(swaps))
            .withColumn("effects", effects)
            .drop(_VECTOR_COLUMN)
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already contain a model."""
        self.trees.save(f"{path}/trees")
        encoding = self.inputs.encoding
        if encoding:
            encoding.known.table.write.parquet(f"{path}/series_codes")
        metadata = (
            list(self.features),
            encoding.known.keys if encoding else [],
            encoding and encoding.name,
        )
        literal_table(SparkSession.active(), [metadata], _INPUTS_SCHEMA).write.json(
            f"{path}/inputs"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        features, keys, kind = spark.read.json(f"{path}/inputs", _INPUTS_SCHEMA).first()
        encoding = (
            ENCODINGS[kind].from_table(spark.read.parquet(f"{path}/series_codes"), keys)
            if kind
            else None
        )
        return cls(
            GBTRegressionModel.load(f"{path}/trees"),
            TreeInputs(tuple(features), encoding),
        )

    @cached_property
    def _leaf_bits(self) -> LeafBitmasks:
        return LeafBitmasks(extract_tree_nodes(SparkSession.active(), self.trees))

    def _owners(self, features: Sequence[str]) -> list[int]:
        """Map each input slot to its index in ``features``. Series key slots map to ``len(features)``."""
        feature_ids = [features.index(name) for name in self.features]
        key_ids = [len(features)] * (self.trees.numFeatures - len(feature_ids))
        return (
            key_ids + feature_ids
            if isinstance(self.inputs.encoding, IndicatorEncoding)
            else feature_ids + key_ids
        )


def fit_trees(
    df: DataFrame,
    features: Sequence[str],
    panel: Panel = HISTORY,
    settings: TreeSettings = TreeSettings(),
    label: str | None = None,
) -> TreeModel:
    """Fit squared-error boosted trees on all of ``df``, which is scanned several times and should be materialized.

    ``label`` defaults to the panel's value column. The same data produces the same model on any cluster.
    """
    return fit_depths(df, features, [settings.depth], panel, settings, label)[
        settings.depth
    ]


def fit_depths(
    df: DataFrame,
    features: Sequence[str],
    depths: Sequence[int],
    panel: Panel = HISTORY,
    settings: TreeSettings = TreeSettings(),
    label: str | None = None,
) -> dict[int, TreeModel]:
    """Fit one model per depth, as in `fit_trees`. The data is encoded, binned and shuffled only once."""
    return fit_feature_sets(df, [features], depths, panel, settings, label)[0]


def fit_feature_sets(
    df: DataFrame,
    feature_sets: Sequence[Sequence[str]],
    depths: Sequence[int],
    panel: Panel = HISTORY,
    settings: TreeSettings = TreeSettings(),
    label: str | None = None,
) -> list[dict[int, TreeModel]]:
    """Fit one model per feature set and depth, as in `fit_depths`. The series key is encoded only once."""
    spark, label = df.sparkSession, label or panel.value
    input_cols = list(dict.fromkeys([*chain.from_iterable(feature_sets), label]))
    require_columns(
        df, [*input_cols, *(panel.columns if settings.series_input else ())]
    )
    n_rows = df.count()
    if not n_rows:
        raise ValueError("There are no rows to train on.")
    encoding = (
        ENCODINGS[settings.series_input].fit(df, panel)
        if settings.series_input
        else None
    )

    booster = _build_booster(settings, label)
    n_tasks, n_samplers = (
        _choose_task_count(n_rows, cost)
        for cost in (_HISTOGRAM_COST_IN_ROWS, _SAMPLER_COST_IN_ROWS)
    )

    def fit(encoded_df: DataFrame, features: Sequence[str]) -> dict[int, TreeModel]:
        inputs = TreeInputs(tuple(features), encoding)
        train_df = encoded_df.select("_hash", inputs.values.alias("inputs"), label)
        ensembles, n_inputs = booster.fit(
            train_df, depths, n_rows, n_tasks, n_samplers, TaskGroupRunner(spark)
        )
        return {
            depth: TreeModel(
                _build_ensemble(spark, replace(booster, depth=depth), trees, n_inputs),
                inputs,
            )
            for depth, trees in zip(depths, ensembles)
        }

    with intermediate_tables(keep=False):
        encoded_df = df.withColumn("_hash", xxhash64(*_get_numeric_columns(df)))
        if encoding:
            # Scalar columns are cheaper to store and scan than the assembled feature array.
            columns = dict.fromkeys(["_hash", *input_cols, encoding.column])
            encoded_df = materialize(
                TreeInputs(input_cols, encoding)
                .of_training_rows(encoded_df, panel)
                .select(*columns)
            )
        return run_concurrently(
            spark, *(partial(fit, encoded_df, features) for features in feature_sets)
        )


def _build_ensemble(
    spark: SparkSession, booster: Booster, trees: Sequence, n_inputs: int
) -> GBTRegressionModel:
    return as_mllib_model(
        spark,
        trees,
        booster.weights,
        n_inputs,
        featuresCol=_VECTOR_COLUMN,
        labelCol=booster.label,
        impurity="variance",
        maxIter=booster.n_trees,
        stepSize=booster.learning_rate / 2,
        maxDepth=booster.depth,
        minInstancesPerNode=booster.min_leaf_rows,
        maxBins=booster.bins,
        seed=booster.seed,
    )


def _build_booster(settings: TreeSettings, label: str) -> Booster:
    return Booster(
        label=label,
        n_trees=settings.n_trees,
        learning_rate=settings.learning_rate,
        depth=settings.depth,
        min_leaf_rows=settings.min_leaf_rows,
        bins=settings.bins,
        seed=settings.seed,
    )


def _get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns that identify a row. Strings are excluded because file paths can vary between runs."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _choose_task_count(n_rows: int, cost_in_rows: int) -> int:
    """Choose a task count that balances rows per task against total task overhead.

    The core count is ignored so that the fitted model does not depend on cluster size.
    """
    balanced_count = min(math.sqrt(n_rows / cost_in_rows), n_rows / _MIN_ROWS_PER_TASK)
    return math.ceil(max(balanced_count, n_rows / _MAX_ROWS_PER_TASK))
