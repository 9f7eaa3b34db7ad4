"""Decode nested encodings one layer at a time, mapping decoded offsets back to the source text."""

from __future__ import annotations

import base64
import bisect
import bz2
import io
import lzma
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import zstandard

SpanMap = Callable[[int, int], tuple[int, int]]


@dataclass(frozen=True)
class Layer:
    """Decoded text with a span mapping to its ``parent`` layer. Bytes are stored as Latin-1, one per character."""

    text: str
    parent: Layer | None = None
    to_parent: SpanMap | None = None
    encodings: tuple[str, ...] = ()
    oversized: bool = False

    def inner(
        self, content: str, to_parent: SpanMap, allowance: DecodeBudget, *encodings: str
    ) -> Layer:
        """Create a child layer, left empty and marked ``oversized`` if its content exceeds the remaining budget."""
        if len(content) > allowance.remaining:
            full_span = to_parent(0, len(content))
            return Layer(
                "",
                self,
                lambda start, end: full_span,
                self.encodings + encodings,
                oversized=True,
            )
        allowance.remaining -= len(content)
        return Layer(content, self, to_parent, self.encodings + encodings)

    def original_span(self, start: int, end: int) -> tuple[int, int]:
        layer = self
        while layer.parent:
            (start, end), layer = layer.to_parent(start, end), layer.parent
        return start, end


@dataclass
class DecodeBudget:
    """The remaining number of decoded characters allowed for a document. Bounds task memory usage."""

    remaining: int


@dataclass(frozen=True)
class Decoder:
    """A decoder whose ``unwrap`` yields child layers. It yields nothing unless the text matches the ``hint`` regex."""

    hint: str
    unwrap: Callable[[Layer, DecodeBudget], Iterator[Layer]]


# Single-character escape sequences used in URLs, source code and HTML.
_URL_ESCAPE = "%([0-9A-Fa-f]{2})"
_UNICODE_ESCAPE = (
    r"\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}|\\x([0-9A-Fa-f]{2})"
    "|&#[xX]([0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});"
)

# Standard or URL-safe base64. The shortest secret encodes to 22 characters; long runs may be line-wrapped.
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64_HINT = f"{_BASE64_CHAR}{{22}}"
_BASE64_RUN = re.compile(
    rf"(?<!{_BASE64_CHAR})(?={_BASE64_HINT})(?:{_BASE64_CHAR}{{60,}}\r?\n)*{_BASE64_CHAR}+={{0,2}}"
)
_BASE64_LINE = re.compile(f"{_BASE64_CHAR}+")

# Magic bytes and a size-limited decompression function for each format.
_DECOMPRESSORS = {
    "gzip": (
        b"\x1f\x8b",
        lambda data, limit: zlib.decompressobj(31).decompress(data, limit),
    ),
    "zlib": (b"\x78", lambda data, limit: zlib.decompressobj().decompress(data, limit)),
    "bzip2": (
        b"BZh",
        lambda data, limit: bz2.BZ2Decompressor().decompress(data, limit),
    ),
    "xz": (
        b"\xfd7zXZ",
        lambda data, limit: lzma.LZMADecompressor(memlimit=1 << 27).decompress(
            data, limit
        ),
    ),
    "zstd": (
        b"\x28\xb5\x2f\xfd",
        lambda data, limit: zstandard.open(io.BytesIO(data)).read(limit),
    ),
}
_DECOMPRESSION_ERRORS = (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError)


def _unescape(
    encoding: str, pattern: re.Pattern, layer: Layer, allowance: DecodeBudget
) -> Iterator[Layer]:
    """Unescape the entire layer so that partially escaped secrets are recovered in full."""
    parts, inner_marks, outer_marks = [], [0], [0]
    for match in pattern.finditer(layer.text):
        code = int(match[match.lastindex], 10 if match.lastgroup else 16)
        literal = layer.text[outer_marks[-1] : match.start()]
        parts += literal, (
            chr(code)
            if code < 0xD800 or 0xDFFF < code < 0x110000
            else "\N{REPLACEMENT CHARACTER}"
        )
        inner_marks.append(inner_marks[-1] + len(literal) + 1)
        outer_marks.append(match.end())
    if parts:
        map_offset = partial(_map_position, inner_marks, outer_marks)
        content = "".join(parts) + layer.text[outer_marks[-1] :]
        yield layer.inner(
            content,
            lambda start, end: (map_offset(start), map_offset(end)),
            allowance,
            encoding,
        )


def _decode_base64(layer: Layer, allowance: DecodeBudget) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, since it may be prefixed by a path or name of any length."""
    for run in _BASE64_RUN.finditer(layer.text):
        lines = list(_BASE64_LINE.finditer(layer.text, *run.span()))
        encoded = "".join(line[0] for line in lines)
        inner_marks = [0]
        for line in lines[:-1]:
            inner_marks.append(inner_marks[-1] + len(line[0]))
        map_offset = partial(
            _map_position, inner_marks, [line.start() for line in lines]
        )
        for skipped in range(4):
            aligned = encoded[
                skipped : -1 if (len(encoded) - skipped) % 4 == 1 else None
            ]
            data = base64.urlsafe_b64decode(aligned + "=" * (-len(aligned) % 4))
            to_parent = partial(_base64_span, map_offset, skipped, len(data), run.end())
            yield layer.inner(data.decode("latin-1"), to_parent, allowance, "base64")


def _base64_span(
    outer: Callable, skipped: int, n_bytes: int, run_end: int, start: int, end: int
) -> tuple[int, int]:
    """Return the parent span of the four-character base64 groups that encode bytes ``start`` to ``end``."""
    n_groups = -(-end // 3)
    parent_end = (
        run_end if 3 * n_groups >= n_bytes else outer(skipped + 4 * n_groups - 1) + 1
    )
    return outer(skipped + start // 3 * 4), parent_end


def _decompress(layer: Layer, allowance: DecodeBudget) -> Iterator[Layer]:
    """Decompress a layer of decoded bytes. Offsets are not preserved, so every span maps to the entire parent."""
    for encoding, (magic, decompress) in _DECOMPRESSORS.items():
        if layer.text.startswith(magic.decode("latin-1")):
            try:
                data = decompress(
                    layer.text.encode("latin-1", "replace"), allowance.remaining + 1
                )
            except _DECOMPRESSION_ERRORS:
                continue
            yield layer.inner(
                data.decode("latin-1"),
                lambda start, end: (0, len(layer.text)),
                allowance,
                encoding,
            )


def _map_position(inner_marks: list[int], outer_marks: list[int], position: int) -> int:
    """Map a decoded position to the parent layer using the nearest recorded offset pair at or before it."""
    index = bisect.bisect_right(inner_marks, position) - 1
    return outer_marks[index] + position - inner_marks[index]


DECODERS = (
    Decoder(_URL_ESCAPE, partial(_unescape, "url", re.compile(_URL_ESCAPE))),
    Decoder(
        _UNICODE_ESCAPE, partial(_unescape, "unicode", re.compile(_UNICODE_ESCAPE))
    ),
    Decoder(_BASE64_HINT, _decode_base64),
    Decoder("^", _decompress),
)
