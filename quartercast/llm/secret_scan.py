"""Detect credentials in text, including inside nested URL, Unicode, base64 and compression encodings.

A worklist starts with the original text. Each layer is scanned, and each encoded span in it is decoded into a
new layer that maps its characters back to their source offsets. This repeats until no new layers are produced.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from quartercast.llm.layers import DECODERS, DecodeBudget, Decoder, Layer
from quartercast.llm.runtime import make_text_udf

PLACEHOLDER = "[REDACTED]"

# Finding kind for a span that exceeds its text's decode budget, such as a decompression bomb.
OVERSIZED = "oversized"
MIN_DECODE_BUDGET = 16 << 20
DECODE_BUDGET_PER_CHARACTER = 64

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, layers: array<string>>>"
)
_FINDING_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int64",
        "end": "int64",
        "layers": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Rule:
    """A detection rule. The ``value`` group needs at least ``min_length`` characters; ``hint`` is a prefilter regex."""

    kind: str
    pattern: re.Pattern
    min_length: int
    hint: str


# The rules match assignments to password-like names, cloud access key ids, and long hexadecimal strings.
_SECRET_NAME_PATTERN = "(?i)(?:password|passwd|secret|token|api_?key)"
RULES = (
    Rule(
        "assign",
        re.compile(
            _SECRET_NAME_PATTERN
            + r"""["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
            re.ASCII,
        ),
        12,
        _SECRET_NAME_PATTERN,
    ),
    Rule("access", re.compile("(?P<value>AKIA[A-Z0-9]+)"), 18, "AKIA"),
    Rule("hex", re.compile("(?P<value>[0-9a-f]{16,})"), 16, "[0-9a-f]{16}"),
)
_KINDS = [*(rule.kind for rule in RULES), OVERSIZED]


class Finding(NamedTuple):
    """A secret's span in the original text, in code points, and its encoding layers, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


def secret_spans(text: Column | str) -> Column:
    """Return an array of `Finding` structs sorted by start and then kind. Null text yields an empty array."""
    return make_text_udf(
        lambda column: pa.array(_scan_batch(column), pa.list_(_FINDING_TYPE)),
        _FINDINGS_SCHEMA,
    )(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return only ``doc_id`` and ``findings`` for every row, including duplicates, without a shuffle."""
    return docs.select("doc_id", secret_spans("text").alias("findings"))


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace each contiguous run of findings in ``text`` with ``placeholder``, preserving rows, columns and nulls."""

    def redact(column: pa.Array) -> pa.Array:
        scanned = zip(column.to_pylist(), _scan_batch(column))
        return pa.array(
            [
                (
                    placeholder.join(_split_around_findings(text, findings))
                    if findings
                    else text
                )
                for text, findings in scanned
            ],
            "string",
        )

    return docs.withColumn("text", make_text_udf(redact, "string")("text"))


def find_secrets(
    text: str, rules: Iterable[Rule] = RULES, decoders: Iterable[Decoder] = DECODERS
) -> list[Finding]:
    """Scan a text and all its decoded layers. ``rules`` and ``decoders`` apply to the outermost layer only.

    Nesting depth is unlimited. Content exceeding the decode budget is reported as `OVERSIZED`, never silently skipped.
    """
    findings: dict[tuple[str, int, int], Finding] = {}
    budget = DecodeBudget(
        max(MIN_DECODE_BUDGET, DECODE_BUDGET_PER_CHARACTER * len(text))
    )
    worklist, seen = [Layer(text)], set()
    while worklist:
        layer = worklist.pop()
        for kind, start, end in _find_matches(layer, rules):
            finding = Finding(kind, *layer.original_span(start, end), layer.encodings)
            findings.setdefault(finding[:3], finding)
        for decoded in (
            decoded for decoder in decoders for decoded in decoder.unwrap(layer, budget)
        ):
            # Identical content from the same source span means a cycle, or the same decoders applied in another order.
            state = xxhash.xxh3_128_digest(decoded.text), decoded.original_span(
                0, len(decoded.text)
            )
            if state not in seen:
                seen.add(state)
                worklist.append(decoded)
        rules, decoders = RULES, DECODERS
    return sorted(
        findings.values(),
        key=lambda finding: (finding.start, _KINDS.index(finding.kind), finding.end),
    )


def _scan_batch(column: pa.Array) -> list[list[Finding]]:
    """Scan a batch, using a vectorized Arrow prefilter on the hints so most texts skip the slower patterns."""

    def filter_by_hint(steps: Sequence) -> Iterator[Iterator]:
        masks = zip(
            *(pc.match_substring_regex(column, step.hint).to_pylist() for step in steps)
        )
        return (compress(steps, mask) for mask in masks)

    return list(
        map(
            find_secrets,
            column.fill_null("").to_pylist(),
            filter_by_hint(RULES),
            filter_by_hint(DECODERS),
        )
    )


def _find_matches(
    layer: Layer, rules: Iterable[Rule]
) -> Iterator[tuple[str, int, int]]:
    if layer.oversized:
        yield OVERSIZED, 0, 0
    for rule in rules:
        for match in rule.pattern.finditer(layer.text):
            if len(match["value"]) >= rule.min_length:
                yield rule.kind, *match.span()


def _split_around_findings(text: str, findings: Sequence[Finding]) -> Iterator[str]:
    """Yield the substrings before, between and after the findings, merging overlapping or adjacent findings."""
    position = -1
    for finding in findings:
        if finding.start > position:
            yield text[max(position, 0) : finding.start]
        position = max(position, finding.end)
    yield text[position:]
