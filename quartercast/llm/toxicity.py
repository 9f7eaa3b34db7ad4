"""Toxic span detection with a conditional random field (CRF), and document scoring from its marginals."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, octet_length, xxhash64

from quartercast.llm.arrays import RaggedArray, merge_spans, slice_by_bytes
from quartercast.llm.crf import (
    CLEAN,
    TOXIC,
    ChainTagger,
    LabelledTokens,
    Tokens,
    fit_tagger,
)
from quartercast.llm.runtime import (
    scratch_tables,
    make_struct_array,
    make_text_udf,
    text_or_empty,
)
from quartercast.llm.spans import SPANS_SCHEMA, group_spans_by_row
from quartercast.llm.token_labels import refine_token_labels
from quartercast.workspace import materialize, materialize_with_metrics

THRESHOLD = 0.7

_TRAINING_BATCH_BYTES = 1 << 17


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the number of labelled ``rows`` and ``text_bytes`` in the training sample.

    Rows are sampled by a hash of the document ID and the model is fitted on the driver. Scoring is not limited.
    """

    rows: int = 3000
    text_bytes: int = 8 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic ``calibration`` coefficients that map a document's marginals to a probability."""

    tagger: ChainTagger
    calibration: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the document ``score`` and its toxic ``spans``, as end-exclusive code point offsets.

        Null texts and texts without words score 0. Rows are scored independently, without a shuffle.
        """
        return make_text_udf(
            self._assess, f"score double, spans {SPANS_SCHEMA}", 1 << 18
        )(text)

    def _assess(self, column: pa.Array) -> pa.Array:
        tokens = Tokens.of(column)
        codes = tokens.words.codes
        marginals = self.tagger.marginals(codes, tokens.features)
        scores = _sigmoid(_summarise_marginals(codes, marginals) @ self.calibration) * (
            codes.lengths > 0
        )
        return make_struct_array(
            score=scores,
            spans=_merge_toxic_spans(tokens, np.flatnonzero(marginals >= 0.5)),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` joined by ``doc_id`` to ``labels``, whose ``toxic`` column is 1 or 0.

    If ``labels`` also has ``spans`` (lists of ``start`` and ``end`` code point offsets), tokens that overlap a span
    are labelled toxic. Otherwise token labels are derived from the document labels.

    Null labels and labels without a matching document are ignored, and conflicting labels resolve to toxic. Null
    text is treated as empty. A model trained without toxic examples flags nothing.
    """
    sample, class_counts = _draw_sample(docs.select("doc_id", "text"), labels, limits)
    batches = [
        _label_tokens(sample[rows])
        for rows in slice_by_bytes(sample["text"], _TRAINING_BATCH_BYTES)
    ]
    tagger = fit_tagger(
        batches if "spans" in labels.columns else refine_token_labels(batches)
    )

    summaries = [
        _summarise_marginals(batch.codes, tagger.marginals(batch.codes, batch.features))
        for batch in batches
    ]
    targets = sample["toxic"].to_numpy().astype(int)
    weights = (class_counts / np.maximum(np.bincount(targets, minlength=2), 1))[targets]
    return ToxicityModel(
        tagger,
        _fit_logistic(np.vstack([np.zeros((0, 4)), *summaries]), targets, weights),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``spans`` for every row, including duplicates. Other columns are dropped."""
    return docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.assess("text")["score"] < threshold)


def _draw_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Table, np.ndarray]:
    """Return a deterministically shuffled stratified sample and the total labelled document count per class."""
    span_aggs = [F.max("spans").alias("spans")] if "spans" in labels.columns else []
    labelled = labels.filter(col("toxic").isNotNull()).groupBy("doc_id")
    labelled = labelled.agg(
        F.max(col("toxic").cast("boolean")).alias("toxic"), *span_aggs
    )
    with scratch_tables(docs.sparkSession):
        labelled, counts = materialize_with_metrics(
            labelled.join(docs, "doc_id", "left_semi").withColumn(
                "draw", xxhash64("doc_id")
            ),
            clean=count_if(~col("toxic")),
            toxic=count_if("toxic"),
        )
        clean, toxic = (
            labelled.filter(col("toxic") == label).orderBy("draw").limit(limits.rows)
            for label in (False, True)
        )
        candidates = docs.join(broadcast(clean.union(toxic)), "doc_id").withColumn(
            "size", octet_length(text_or_empty())
        )
        candidates = materialize(candidates.filter(col("size") <= limits.text_bytes))
        running_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
        sample_ids = candidates.select(
            "doc_id", (running_bytes <= limits.text_bytes).alias("fits")
        ).filter("fits")
        sample = candidates.join(
            broadcast(sample_ids), "doc_id", "left_semi"
        ).withColumn("draw", xxhash64("draw"))
        return sample.toArrow().sort_by("draw"), np.array(
            [counts["clean"], counts["toxic"]]
        )


def _label_tokens(batch: pa.Table) -> LabelledTokens:
    """Label tokens from span annotations if available, otherwise from their document's label."""
    tokens = Tokens.of(batch["text"])
    codes = tokens.words.codes
    is_toxic = RaggedArray(
        np.repeat(batch["toxic"].to_numpy(), codes.lengths), codes.offsets
    )
    if "spans" in batch.column_names:
        indices = np.arange(len(codes.values))
        starts, ends = (
            RaggedArray(bounds, codes.offsets)
            for bounds in _code_point_spans(tokens, indices, indices)[1:]
        )
        is_toxic.values[:] = False
        for row, spans in enumerate(batch["spans"].to_pylist()):
            for span in spans or ():
                is_toxic[row][
                    (starts[row] < span["end"]) & (ends[row] > span["start"])
                ] = True
    return LabelledTokens(
        codes, tokens.features, np.where(is_toxic.values, TOXIC, CLEAN).astype(np.int8)
    )


def _merge_toxic_spans(tokens: Tokens, flagged: np.ndarray) -> pa.Array:
    """Merge consecutive flagged tokens within each text into spans."""
    # Offset token indices by row number so that spans never merge across adjacent texts.
    shifted = flagged + np.searchsorted(tokens.words.codes.offsets, flagged, "right")
    starts, ends = merge_spans(shifted, shifted + 1)
    first = flagged[np.searchsorted(shifted, starts)]
    last = flagged[np.searchsorted(shifted, ends - 1)]
    return group_spans_by_row(
        len(tokens.texts), *_code_point_spans(tokens, first, last)
    )


def _code_point_spans(
    tokens: Tokens, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and the start and end code point offsets of each token range."""
    rows = np.searchsorted(tokens.words.codes.offsets, first, "right") - 1
    continuation_byte_offsets = np.flatnonzero(tokens.texts.values >> 6 == 0b10)
    text_starts, starts, ends = (
        byte_offsets - np.searchsorted(continuation_byte_offsets, byte_offsets)
        for byte_offsets in (
            tokens.texts.offsets[rows],
            tokens.words.starts[first],
            tokens.words.ends[last],
        )
    )
    return rows, starts - text_starts, ends - text_starts


def _summarise_marginals(codes: RaggedArray, marginals: np.ndarray) -> np.ndarray:
    """Return calibration features per text: intercept, max marginal, log toxic mass and log length-normalised mass.

    The mass is a sum of squared marginals, so small probabilities on many clean words do not inflate it.
    """
    maxima = np.zeros(len(codes))
    mass = codes.sums(marginals**2)
    np.maximum.at(maxima, codes.rows(), marginals)
    return np.column_stack(
        [
            np.ones(len(codes)),
            maxima,
            np.log1p(mass),
            np.log1p(1000 * mass / (codes.lengths + 50)),
        ]
    )


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted, L2-regularised logistic regression using Newton's method."""
    coefficients = np.zeros(features.shape[1])
    l2_penalty = np.diag([0.01, 1, 1, 1])
    for _ in range(30):
        probabilities = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (targets - probabilities))
            - l2_penalty @ coefficients
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features + l2_penalty
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
