import itertools

import pytest

from quartercast.llm.jaccard import (
    JaccardSettings,
    deduplicate_by_similarity,
    cluster_near_duplicates,
)
from quartercast.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    load_sample_texts,
)
from tests.support import assert_same_rows, table


def brute_force_clusters(texts: dict) -> list[tuple]:
    """Compute each document's cluster ID and near-duplicate count by comparing all pairs."""
    words = {
        doc_id: (text or "").lower().encode().split() for doc_id, text in texts.items()
    }
    shingles = {
        n: {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for n, tokens in words.items()
        if tokens
    }
    clusters, degrees = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(texts, 0)
    for a, b in itertools.combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if 5 * n_shared >= 4 * (len(shingles[a]) + len(shingles[b]) - n_shared):
            degrees[a] += 1
            degrees[b] += 1
            min_id, max_id = sorted([clusters[a], clusters[b]])
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return [(doc_id, clusters[doc_id], degrees[doc_id]) for doc_id in texts]


def test_banding_maximises_rows_per_band_for_target_recall():
    assert JaccardSettings().banding() == (24, 5)
    assert JaccardSettings(recall=0.9).banding() == (13, 8)
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardSettings(threshold=0.01).banding()


@pytest.mark.parametrize(
    "block_ngrams", [1 << 20, 1200], ids=["whole_homes", "many_blocks"]
)
def test_clusters_and_degrees_match_brute_force(spark, block_ngrams):
    edit_chain = [generate_text(100, 1)]
    words = [f"w{n}" for n in range(14)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 1, step))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *reversed(edit_chain),
        *(replace_random_words(generate_text(120, 2), n % 4, n) for n in range(60)),
        *(" ".join(words[:n]) for n in (14, 12, 11)),
        *(f"{generate_text(40, 3)} {generate_text(20, 100 + n)}" for n in range(10)),
        "Short TEXT",
        "short\ttext\n",
        generate_text(20000, 4),
        replace_random_words(generate_text(20000, 4), 200, 0),
    ]
    docs_df = documents(spark, texts, "node", "digest", "class_id", "text_hash")
    clusters_df = cluster_near_duplicates(
        docs_df.union(docs_df.filter("doc_id < 40")),
        JaccardSettings(block_ngrams=block_ngrams),
    )
    assert_same_rows(clusters_df, brute_force_clusters(dict(enumerate(texts))))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(200, 1)
    other = generate_text(50, 2)
    expected = [(3, text), (8, other), (9, None), (10, ""), (None, text)]
    rows = [
        (7, replace_random_words(text, 1, 0)),
        (5, text.upper()),
        (8, other),
        *expected,
    ]
    docs_df = table(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "2 AS number", "4 AS class_id"
    )
    assert_same_rows(
        deduplicate_by_similarity(docs_df), [(*row, 2, 4) for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_sample_documents_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_same_rows(
        near_duplicate_classes(spark, data_dir),
        brute_force_clusters(load_sample_texts(data_dir)),
    )
