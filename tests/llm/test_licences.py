import re
import textwrap

import numpy as np
import pytest

from quartercast.llm.licence_templates import TEMPLATES, LicenceTemplate
from quartercast.llm.licences import scan_licences
from quartercast.llm.queries import licence_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    generate_text,
    load_sample_texts,
)
from tests.support import assert_same_rows, plan_of

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "all-rights-reserved",
}


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("https", "http"))


def dice(text: str, other: str) -> float:
    a, b = (set(zip(words, words[1:])) for words in map(words_of, (text, other)))
    return 2 * len(a & b) / (len(a) + len(b))


def brute_force_window_matches(text: str, threshold: float) -> list[tuple[float, str]]:
    """Score every word window against every template and return (negated Dice score, licence) per accepted match."""
    words = words_of(text)
    bigrams = list(zip(words, words[1:]))
    templates = [
        set(zip(tokens, tokens[1:]))
        for tokens in (words_of(template.text) for template in TEMPLATES)
    ]
    in_template = np.array(
        [[bigram in template for template in templates] for bigram in bigrams]
    )
    template_sizes = [*map(len, templates)]
    candidates, selected = [], []
    for start, first_bigram in enumerate(bigrams):
        stop = [*bigrams, first_bigram].index(first_bigram, start + 1)
        first_positions = [
            n for n in range(start, stop) if bigrams.index(bigrams[n], start) == n
        ]
        scores = (
            2
            * in_template[first_positions].cumsum(axis=0)
            / np.add.outer(np.arange(1, len(first_positions) + 1), template_sizes)
        )
        for n in np.flatnonzero(in_template[start] & (scores.max(axis=0) >= threshold)):
            best_idx = np.flatnonzero(scores[:, n] == scores[:, n].max())[-1]
            span = range(start, [*first_positions, stop][best_idx + 1])
            candidates.append(
                (
                    -float(scores[best_idx, n]),
                    span,
                    TEMPLATES[n].licence,
                    best_idx + 1 < template_sizes[n],
                )
            )
    for window in sorted(
        candidates, key=lambda w: (w[0], -len(w[1]), w[1].start, *w[2:])
    ):
        if all(
            2 * len({*window[1]} & {*higher_ranked[1]}) < len(window[1])
            for higher_ranked in selected
        ):
            selected.append(window)
    return [
        (score, licence)
        for score, span, licence, is_partial in selected
        if not is_partial
        or {other[2] for other in candidates if other[:2] == (score, span)} == {licence}
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, threshold):
    template_words = [words_of(template.text) for template in TEMPLATES[:40]]
    texts = [
        replace_random_words(" ".join(words), len(words) // words_per_edit, 0)
        for words in template_words
        for words_per_edit in (4, 9, 30)
    ]
    texts += [
        " ".join(words[: len(words) * tenths // 10])
        for words in template_words
        for tenths in (4, 7)
    ]
    texts += [
        " ".join(words + words_of(generate_text(len(words) // 2, 1)))
        for words in template_words
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        full_text_scores = [
            (-dice(text, template.text), template.licence) for template in TEMPLATES
        ]
        neg_dice, licence = min(
            full_text_scores + brute_force_window_matches(text, threshold)
        )
        expected.append(
            (doc_id, licence, -neg_dice)
            if -neg_dice >= threshold
            else (doc_id, None, None)
        )
    assert_same_rows(
        scan_licences(documents(spark, texts), threshold=threshold).drop("matches"),
        expected,
    )


def test_detects_licences_embedded_in_longer_texts(spark):
    header = "\n".join(f" * {line}" for line in TEMPLATES[0].text.upper().split("\n"))
    texts = [
        f"/* Copyright 2020 Someone. All rights reserved.\n *\n{header}\n */\n\n{generate_text(900, 1)}",
        f"{generate_text(30000, 2)}. Licensed under CC BY 4.0. {generate_text(9, 3)}",
        "Released under the MIT Licence\r\nReleased under the MIT License",
        "This work is licensed under the Unheard License. Some rights were reserved for the software.",
        *EDGE_CASE_TEXTS,
    ]
    rows = index_by_id(scan_licences(documents(spark, texts, "matches", "licence")))
    detected = [
        [match["licence"] for match in rows[n]["matches"]] for n in range(len(texts))
    ]
    assert detected == [["MIT", "all-rights-reserved"], ["CC-BY-4.0"], ["MIT"]] + [
        []
    ] * (1 + len(EDGE_CASE_TEXTS))
    assert rows[1]["matches"] == [
        {"licence": "CC-BY-4.0", "dice": 1.0, "passage": "Licensed under CC BY 4.0."}
    ]


@pytest.mark.parametrize(
    "gap, line_end", [("\n", "\n"), (" ", "\n"), (" ", " "), (" ", "\n\n")]
)
def test_detects_line_wrapped_licences_without_delimiters(spark, gap, line_end):
    wrapped = [
        line_end.join(textwrap.wrap(template.text, 60)) for template in TEMPLATES
    ]
    texts = [
        f"İstanbul {generate_text(400, n)} and{gap}{licence_text}{gap}{generate_text(400, 999)}"
        for n, licence_text in enumerate(wrapped)
    ]
    rows = index_by_id(scan_licences(documents(spark, texts)))
    for n, template in enumerate(TEMPLATES):
        assert (rows[n]["licence"], rows[n]["dice"]) == (template.licence, 1.0)
        assert rows[n]["matches"][0]["passage"].rstrip("./") == wrapped[n].rstrip("./")


def test_matches_windows_shorter_or_longer_than_template_without_false_positives(spark):
    mit, isc, _, bsd = (words_of(template.text) for template in TEMPLATES[:4])
    # The truncated, padded and spliced licences are synthetic test data.
    cases = [
        (mit[:120], {"MIT"}),
        (mit[:80] + words_of(generate_text(60, 5)) + mit[80:], {"MIT"}),
        (mit[:80] + ["again"] * 2000 + mit[80:], {"MIT"}),
        (
            mit[:80] + words_of("all rights reserved") + mit[80:],
            {"MIT", "all-rights-reserved"},
        ),
        (mit + isc + bsd + bsd, {"MIT", "ISC", "BSD-3-Clause"}),
        (words_of("This work is licensed under CC BY-NC 4.0") * 200, {"CC-BY-NC-4.0"}),
        (words_of("This work is licensed under the Unheard License"), set()),
        (mit[:80], set()),
    ]
    texts = [
        " ".join(
            words_of(generate_text(500, 1)) + words + words_of(generate_text(500, 2))
        )
        for words, _ in cases
    ]
    rows = index_by_id(scan_licences(documents(spark, texts)))
    for n, (_, expected) in enumerate(cases):
        assert {match["licence"] for match in rows[n]["matches"]} == expected
    for n, (words, _) in enumerate(cases[:3]):
        assert rows[n]["dice"] == dice(" ".join(words), TEMPLATES[0].text)


def test_custom_templates_replace_defaults(spark):
    templates = [
        LicenceTemplate("in-house", "Für den internen Gebrauch bestimmt"),
        LicenceTemplate("no bigrams", "word"),
    ]
    docs_df = documents(
        spark, ["FÜR DEN INTERNEN GEBRAUCH", "All rights reserved.", "word"]
    )
    expected = [(0, "in-house", 6 / 7), (1, None, None), (2, None, None)]
    assert_same_rows(
        scan_licences(docs_df.union(docs_df), templates).drop("matches"), expected * 2
    )
    assert scan_licences(documents(spark, [])).collect() == []


def test_detects_sample_document_notices_without_python_udfs_or_shuffle(
    spark, data_root
):
    result_df = licence_scan(spark, data_root / "sf0.01")
    assert not re.search("Python|Arrow|Pandas|Exchange", plan_of(result_df))
    rows = index_by_id(result_df)
    for doc_id, text in load_sample_texts(data_root / "sf0.01").items():
        expected = {NOTICES[line] for line in text.split("\n") if line in NOTICES}
        assert expected <= {match["licence"] for match in rows[doc_id]["matches"]}
        assert re.search("(?i)under|reserved", text) or not rows[doc_id]["matches"]
