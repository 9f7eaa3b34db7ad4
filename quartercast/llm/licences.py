"""Detect licence texts and notices by the Dice coefficient of their word bigrams, using only Spark SQL functions.

A *passage* is a sentence, a line, consecutive paragraphs, the whole text, or a *window*: any contiguous span of
words. Two filters prune nearly all passage-template comparisons without introducing false negatives:

- At threshold ``t``, a passage must share at least ``t / (2 - t)`` of a template's bigrams. It must therefore
  contain one of a few *keywords* of that template, and texts without any keyword are skipped.
- For the same reason, its bigram count must be within that factor of the template's.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    array_sort,
    ceil,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from quartercast.llm.licence_templates import TEMPLATES, LicenceTemplate

THRESHOLD = 0.8
MAX_PARAGRAPHS = 6

_SPELLINGS = {"licence": "license", "https": "http"}
_ROUNDING_TOLERANCE = 1e-9
_TEMPLATES_TYPE = "array<struct<licence: string, bigrams: array<string>>>"
_MATCHES_TYPE = "array<struct<licence: string, dice: double, passage: string>>"
# Matches the raw text of a `_words` token and its leading separators. U+0130 ends a word as lowercasing adds a dot.
_RAW_WORD_PATTERN = r"\G[^\p{L}\p{N}]*+(?:[\p{L}\p{N}&&[^İ]]*+İ|[\p{L}\p{N}]+)"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``licence`` and ``dice`` score (both null if no match), and all ``matches``.

    Null, empty and one-word texts match nothing. Rows are scanned independently, without a shuffle, so duplicate
    rows get the same result. Other columns are ignored.
    """
    # Explode a single-element array so that Spark does not re-evaluate the scan for each derived column.
    matches_df = docs.select(
        "doc_id",
        explode(array(licence_matches("text", templates, threshold))).alias("matches"),
    )
    best = get("matches", 0)
    return matches_df.select(
        "doc_id",
        best["licence"].alias("licence"),
        best["dice"].alias("dice"),
        "matches",
    )


def licence_matches(
    text: Column | str,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> Column:
    """Return the ``licence``, ``dice`` and ``passage`` of each licence found, by descending score and then name.

    Each passage is matched to its most similar template, and the best passage per licence is kept. Spans of up to
    `MAX_PARAGRAPHS` paragraphs (more if a template has more) are compared as a unit. Windows can cross any number
    of lines and paragraphs, and are reported when they score higher. The templates are embedded in the query plan
    as a literal, so this scales to hundreds of templates but not millions.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1].")
    bigram_sets = [_template_bigrams(template.text) for template in templates]
    keywords = sorted(
        {
            word
            for bigrams in bigram_sets
            for word in _select_keywords(bigrams, threshold)
        }
    )
    records = [
        {"licence": t.licence, "bigrams": sorted(map(" ".join, bigrams))}
        for t, bigrams in zip(templates, bigram_sets)
    ]
    templates_col = from_json(lit(json.dumps(records)), _TEMPLATES_TYPE)
    vocab = sorted({bigram for template in records for bigram in template["bigrams"]})
    max_paragraphs = max(
        [MAX_PARAGRAPHS, *(template.text.count("\n\n") + 1 for template in templates)]
    )

    def has_keyword(passage: Column) -> Column:
        return exists(_words(passage), lambda word: word.isin(keywords))

    def match_passage(passage: Column) -> Column:
        return _let(
            _bigrams(_words(passage)),
            lambda bigrams: _find_closest_template(
                passage, bigrams, templates_col, threshold
            ),
        )

    def keep_best_per_licence(ranked: Column) -> Column:
        return F.filter(
            ranked,
            lambda match, i: array_position(ranked["licence"], match["licence"])
            == i + 1,
        )

    def add_window_matches(passage_matches: Column) -> Column:
        def improves_score(window: Column) -> Column:
            same_licence = F.filter(
                passage_matches, lambda match: match["licence"] == window["licence"]
            )
            return forall(
                same_licence, lambda match: window["minus_dice"] < match["minus_dice"]
            )

        windows = _let(
            _pairs(_words(text)),
            lambda bigrams: _find_matching_windows(
                bigrams, templates_col, vocab, threshold
            ),
        )
        better_windows = F.filter(
            _let(_let(windows, _suppress_overlapping_windows), keep_best_per_licence),
            improves_score,
        )
        return concat(
            passage_matches,
            transform(better_windows, lambda window: _window_to_match(window, text)),
        )

    text = col(text) if isinstance(text, str) else text
    passage_matches = flatten(
        transform(F.filter(_passages(text, max_paragraphs), has_keyword), match_passage)
    )
    best = _let(
        array_sort(_let(passage_matches, add_window_matches)), keep_best_per_licence
    )
    matches = transform(
        best,
        lambda match: struct(match["licence"], -match["minus_dice"], match["passage"]),
    )
    return when(has_keyword(text), matches.cast(_MATCHES_TYPE)).otherwise(
        array().cast(_MATCHES_TYPE)
    )


def _passages(text: Column, max_paragraphs: int) -> Column:
    def build_paragraph_spans(paragraphs: Column) -> Column:
        def build_spans_at(_: Column, start: Column) -> Column:
            lengths = sequence(
                lit(1), least(lit(max_paragraphs), F.size(paragraphs) - start)
            )
            return transform(
                lengths,
                lambda length: array_join(
                    F.slice(paragraphs, start + 1, length), "\n\n"
                ),
            )

        return flatten(transform(paragraphs, build_spans_at))

    sentences = split(text, r"\n|(?<=[.!?])\s+")
    lines = split(text, r"\n")
    # A line without letters or digits, such as a bare comment marker, ends a paragraph.
    paragraph_spans = _let(split(text, r"\n[^\p{L}\p{N}]*\n"), build_paragraph_spans)
    return array_distinct(concat(sentences, lines, paragraph_spans, array(text)))


def _find_closest_template(
    passage: Column, bigrams: Column, templates: Column, threshold: float
) -> Column:
    """Return the best template match as a single-element array, or an empty array if none reaches the threshold."""
    size = F.size(bigrams)
    ratio = threshold / (2 - threshold) - _ROUNDING_TOLERANCE

    def within_size_bounds(template: Column) -> Column:
        return least(size, F.size(template["bigrams"])) >= ratio * greatest(
            size, F.size(template["bigrams"])
        )

    def score_template(template: Column) -> Column:
        overlap = F.size(array_intersect(bigrams, template["bigrams"]))
        minus_dice = try_divide(-2 * overlap, size + F.size(template["bigrams"])).alias(
            "minus_dice"
        )
        return struct(
            minus_dice, template["licence"].alias("licence"), passage.alias("passage")
        )

    candidates = transform(F.filter(templates, within_size_bounds), score_template)
    return F.slice(
        array_sort(
            F.filter(candidates, lambda match: match["minus_dice"] <= -threshold)
        ),
        1,
        1,
    )


def _find_matching_windows(
    bigrams: Column, templates: Column, vocab: list[str], threshold: float
) -> Column:
    """Return the best window per template and start position that reaches the threshold, by descending score and length.

    Trimming a bigram absent from the template never lowers the score, so windows start and end with a shared bigram.
    """
    ratio = threshold / (2 - threshold)

    def match_templates(hit_positions: Column, hit_bigrams: Column) -> Column:
        def get_min_overlap(template: Column) -> Column:
            return greatest(
                ceil(F.size(template["bigrams"]) * ratio - _ROUNDING_TOLERANCE), lit(1)
            ).cast("int")

        def find_template_windows(template: Column) -> Column:
            distinct_limit = least(
                F.size(template["bigrams"]) / ratio + 1, F.size(bigrams)
            ).cast("int")

            def find_window_at(start: Column) -> Column:
                span_expr = _slice_bigrams(bigrams, start, distinct_limit)
                return _let(
                    span_expr,
                    lambda span: _find_best_prefix_window(
                        span, start, template, get_min_overlap(template)
                    ),
                )

            starts = F.filter(
                hit_positions,
                lambda i: array_contains(template["bigrams"], get(bigrams, i)),
            )
            return F.filter(
                transform(starts, find_window_at),
                lambda window: window["minus_dice"] <= -threshold,
            )

        candidates = F.filter(
            templates,
            lambda t: F.size(array_intersect(t["bigrams"], hit_bigrams))
            >= get_min_overlap(t),
        )
        return sort_array(flatten(transform(candidates, find_template_windows)))

    def match_at_positions(positions: Column) -> Column:
        return _let(
            array_distinct(transform(positions, lambda i: get(bigrams, i))),
            lambda hits: match_templates(positions, hits),
        )

    return _let(
        F.filter(
            sequence(lit(0), F.size(bigrams)), lambda i: get(bigrams, i).isin(vocab)
        ),
        match_at_positions,
    )


def _slice_bigrams(bigrams: Column, start: Column, distinct_limit: Column) -> Column:
    """Slice bigrams from ``start``, doubling the length until ``distinct_limit`` are distinct or the text ends.

    The slice is truncated where its first bigram repeats, since a later start then gives the same set of bigrams.
    """

    def truncate_at_repeat(span: Column) -> Column:
        repeat_index = array_position(
            F.slice(span, 2, F.size(span)), get(span, 0)
        ).cast("int")
        return when(repeat_index > 0, F.slice(span, 1, repeat_index)).otherwise(span)

    def try_next_length(acc: Column, exponent: Column) -> Column:
        def keep_if_complete(span: Column) -> Column:
            return when(
                (F.size(span) < length)
                | (F.size(array_distinct(span)) >= distinct_limit),
                span,
            )

        length = least(distinct_limit * F.pow(2, exponent), F.size(bigrams) + 1).cast(
            "int"
        )
        return coalesce(
            acc,
            _let(
                _let(F.slice(bigrams, start + 1, length), truncate_at_repeat),
                keep_if_complete,
            ),
        )

    return aggregate(
        sequence(lit(1), lit(31)), lit(None).cast("array<string>"), try_next_length
    )


def _find_best_prefix_window(
    span: Column, start: Column, template: Column, min_overlap: Column
) -> Column:
    """Return the best-scoring prefix of ``span`` with at least ``min_overlap`` template bigrams, or null if none."""

    def select_best_prefix(distinct: Column) -> Column:
        # `array_distinct` preserves first-occurrence order, so a bigram's position is its prefix's distinct count.
        def score_prefix(bigram: Column, index: Column) -> Column:
            size = array_position(distinct, bigram)
            template_size = F.size(template["bigrams"])
            length = coalesce(
                array_position(span, get(distinct, size.cast("int"))) - 1, F.size(span)
            )
            window = struct(
                (-2 * (index + 1) / (size + template_size)).alias("minus_dice"),
                (-length).cast("int").alias("minus_length"),
                start.alias("start"),
                template["licence"].alias("licence"),
                (size < template_size).alias("partial"),
            )
            return when(index + 1 >= min_overlap, window)

        return array_min(
            transform(array_intersect(distinct, template["bigrams"]), score_prefix)
        )

    return _let(array_distinct(span), select_best_prefix)


def _suppress_overlapping_windows(ranked: Column) -> Column:
    """Apply non-maximum suppression to ranked windows, then drop ambiguous partial matches.

    A window at least half covered by a better one is only a weaker match on the same text. A window is ambiguous if
    it is shorter than its template and matches another licence equally well, e.g. "This work is licensed under the".
    """

    def get_end(window: Column) -> Column:
        return window["start"] - window["minus_length"]

    def append_unless_covered(acc: Column, window: Column) -> Column:
        def covers_window(selected: Column) -> Column:
            overlap = least(get_end(selected), get_end(window)) - greatest(
                selected["start"], window["start"]
            )
            return 2 * overlap >= -window["minus_length"]

        return when(exists(acc, covers_window), acc).otherwise(
            concat(acc, array(window))
        )

    def is_unambiguous(window: Column) -> Column:
        def is_tied(other: Column) -> Column:
            same_span = (other["start"] == window["start"]) & (
                get_end(other) == get_end(window)
            )
            return (
                same_span
                & (other["minus_dice"] == window["minus_dice"])
                & (other["licence"] != window["licence"])
            )

        return ~(window["partial"] & exists(ranked, is_tied))

    return F.filter(
        aggregate(ranked, F.slice(ranked, 1, 0), append_unless_covered), is_unambiguous
    )


def _window_to_match(window: Column, text: Column) -> Column:
    """Convert a window to a match struct, extracting its passage from the original text."""
    raw_words = regexp_extract_all(text, lit(_RAW_WORD_PATTERN), 0)
    raw_passage = array_join(
        F.slice(raw_words, window["start"] + 1, 1 - window["minus_length"]), ""
    )
    passage = regexp_replace(raw_passage, r"^[^\p{L}\p{N}]+", "").alias("passage")
    return struct(
        window["minus_dice"].alias("minus_dice"),
        window["licence"].alias("licence"),
        passage,
    )


def _words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens with normalised spelling."""
    text = lower(text)
    for variant, standard in _SPELLINGS.items():
        text = replace(text, lit(variant), lit(standard))
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    return array_distinct(_pairs(words))


def _pairs(words: Column) -> Column:
    def build_bigrams(tokens: Column) -> Column:
        return transform(
            F.slice(tokens, 2, F.size(tokens)),
            lambda word, i: concat(get(tokens, i), lit(" "), word),
        )

    return _let(words, build_bigrams)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated only once, however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _template_bigrams(text: str) -> set[tuple[str, str]]:
    """Precompute a template's bigrams on the driver, using the same normalisation as `_words`."""
    text = text.lower()
    for variant, standard in _SPELLINGS.items():
        text = text.replace(variant, standard)
    words = re.findall(r"[^\W_]+", text)
    return set(zip(words, words[1:]))


def _select_keywords(bigrams: set[tuple[str, str]], threshold: float) -> list[str]:
    """Greedily select a template's longest words until any match must contain at least one of them."""
    min_overlap = max(
        math.ceil(len(bigrams) * threshold / (2 - threshold) - _ROUNDING_TOLERANCE), 1
    )
    keywords = []
    while len(bigrams) >= min_overlap:
        keywords.append(
            max(
                (word for bigram in bigrams for word in bigram),
                key=lambda word: (len(word), word),
            )
        )
        bigrams = {bigram for bigram in bigrams if keywords[-1] not in bigram}
    return keywords
