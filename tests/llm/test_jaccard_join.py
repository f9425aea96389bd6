from collections import Counter
from itertools import combinations
from random import Random
from unittest import mock

import pytest
import regex
from pyspark.sql import DataFrame

from skyvigil.llm import queries, queries_sql
from skyvigil.llm.jaccard_join import ChosenPathJoin
from skyvigil.llm.tiles import Candidates
from tests.llm.support import (
    compute_expected_classes,
    documents,
    query_documents_with_duckdb,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)
from tests.support import assert_same_table, collect_row_counts, collect_rows


def find_similar_pairs(rows: list[tuple]) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair of row indices that scores at least 0.8."""

    def get_shingles(text: str) -> set:
        words = regex.findall(r"[\p{L}\p{N}\p{M}]+", text.casefold())
        return set(zip(*(words[shift:] for shift in range(5)))) or {
            tuple(words) or text
        }

    shingle_sets = [get_shingles(text or "") for _, text in rows]
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(rows)), 2)
    }
    similarities = {
        (a, b): overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


@pytest.fixture(scope="module")
def crowded() -> list[tuple]:
    """Return rows with a cluster and a long chain of near-duplicates, texts sharing a passage, and exact duplicates."""
    rng = Random(3)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 40)
    chain = [generate_text(rng, 120)]
    while len(chain) < 40:
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = (
        [replace_random_words(rng, original, 1 + n % 3) for n in range(70)]
        + chain
        + [original] * 30
    )
    texts += [f"{generate_text(rng, 50)} {passage}" for _ in range(90)]
    texts += [replace_random_words(rng, text, 1) for text in texts[-15:]]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_handles_threshold_boundary_and_edge_case_rows(spark):
    words = [f"w{n}" for n in range(105)]
    rows = make_edge_case_rows() + [
        (1, " ".join(words[:104])),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:104])),
        (4, "Four words, no more"),
        (5, "FOUR WORDS NO MORE!"),
        (None, "four words no more"),
        (6, replace_random_words(Random(0), make_edge_case_rows()[8][1], 100)),
    ]
    links = find_similar_pairs(rows)
    assert 0.8 in links.values()
    assert collect_row_counts(
        ChosenPathJoin().classes(documents(spark, rows))
    ) == Counter(compute_expected_classes(rows, list(links)))


def test_large_buckets_are_split_or_tiled_without_losing_links(
    shuffling_spark, crowded
):
    join = ChosenPathJoin(leaf_size=24, block_bytes=40_000)
    with mock.patch.object(
        ChosenPathJoin, "_split", autospec=True, side_effect=ChosenPathJoin._split
    ) as spy_split:
        actual = collect_row_counts(join.classes(documents(shuffling_spark, crowded)))
    assert actual == Counter(
        compute_expected_classes(crowded, list(find_similar_pairs(crowded)))
    )
    assert spy_split.call_count > 1


def test_dense_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    text = generate_text(Random(5), 200)
    original_layout = Candidates._laid_out
    tile_row_counts = []

    def spy_layout(candidates: Candidates, assignments_df: DataFrame) -> DataFrame:
        tile_row_counts.append(
            (tiles_df := original_layout(candidates, assignments_df)).count()
        )
        return tiles_df

    docs_df = documents(spark, [(n, f"{text} visitor {n}") for n in range(1500)])
    with mock.patch.object(Candidates, "_laid_out", spy_layout):
        classes_df = ChosenPathJoin(block_bytes=100_000).classes(docs_df)
    assert collect_row_counts(classes_df, "class_id", "n_links") == {(0, 1499): 1500}
    assert sum(tile_row_counts) < 1600


def test_links_are_unique_and_use_lowest_doc_id_of_exact_duplicates(spark, crowded):
    canonical_rows = sorted(
        {
            text: (doc_id, text) for doc_id, text in sorted(crowded, reverse=True)
        }.values()
    )
    expected = [
        (canonical_rows[a][0], canonical_rows[b][0], similarity)
        for (a, b), similarity in find_similar_pairs(canonical_rows).items()
    ]
    assert (
        sorted(
            collect_rows(
                ChosenPathJoin(block_bytes=40_000).links(documents(spark, crowded))
            )
        )
        == expected
    )


def test_deduplicate_keeps_one_row_per_class_and_preserves_columns(spark):
    text = generate_text(Random(4), 100)
    docs_df = documents(
        spark,
        [
            (3, text),
            (2, text + " more"),
            (2, text + " more"),
            (None, "alone"),
            (5, None),
        ],
    )
    deduplicated_df = ChosenPathJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df) == collect_row_counts(
        docs_df.filter("doc_id IS DISTINCT FROM 3").distinct()
    )


def test_run_count_increases_with_recall_and_invalid_recall_raises(spark):
    runs = [ChosenPathJoin(recall=recall).runs for recall in (0.8, 0.99, 0.999_999)]
    assert runs == sorted(set(runs))
    with pytest.raises(ValueError, match="recall"):
        ChosenPathJoin(recall=1)


def test_empty_input_returns_no_classes(spark):
    assert collect_rows(ChosenPathJoin().classes(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_documents_with_duckdb(sample_dir, queries_sql.NEAR_DUPLICATES_SQL)
    assert_same_table(queries.near_copies(spark, sample_dir).toArrow(), expected)
