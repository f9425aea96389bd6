from collections import Counter
from itertools import combinations
from random import Random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from skyvigil.llm import edit_distance, fingerprints, tiles
from skyvigil.llm.edit_distance import TOO_FAR, edit_distances
from skyvigil.llm.fingerprints import (
    SAMPLES,
    WALKS,
    EditDistanceJoin,
    embed,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    compute_expected_classes,
    documents,
    levenshtein,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)
from tests.support import collect_row_counts, create_df, collect_rows


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", text[pos] + "#"]) + text[pos + 1 :]
    return text


def compute_reference_walk_samples(text: str, walk: int) -> list[int]:
    """Compute the samples of one random walk with a naive step-by-step implementation."""
    symbols = [ord(char) % 255 + 1 for char in text] + [0]
    stride = int(fingerprints._sampling_strides(len(text)))
    step_bits = np.concatenate(
        [
            fingerprints._random_step_bits(start)
            for start in range(0, stride * SAMPLES, 128)
        ]
    )
    pos, embedding = 0, []
    for step in range(stride * SAMPLES):
        embedding.append(symbols[pos])
        pos += int(step_bits[step, symbols[pos]]) >> walk & 1
    assert pos == len(text)
    return embedding[::stride]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab 🙂", max_size=14), min_size=2, max_size=5),
    st.integers(0, 15),
    st.sampled_from([0, 700]),
)
def test_edit_distances_are_exact_up_to_the_limit(texts, limit, padding):
    a, b = np.array(list(combinations(range(len(texts)), 2))).T
    limits = np.maximum(limit - b, 0)
    exact = [levenshtein(texts[x], texts[y]) for x, y in zip(a, b)]
    actual = edit_distances(
        ["x" * padding + text + "y" * padding for text in texts], a, b, limits
    )
    assert actual.tolist() == [
        d if d <= max_edits else TOO_FAR for d, max_edits in zip(exact, limits)
    ]


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 200, 700])
def test_bit_parallel_and_diagonal_transition_distances_match(size):
    rng = Random(size)
    text = "".join(rng.choices("ab 🙂", k=size))
    # The edited and rotated copies are synthetic test data.
    texts = [
        text,
        "",
        text[::-1],
        text[size // 9 :] + text[: size // 9],
        text[size // 7 :],
    ]
    texts += [apply_random_edits(rng, text, size // divisor) for divisor in (3, 10, 30)]
    a, b = np.indices((len(texts), len(texts))).reshape(2, -1)
    exact = edit_distance._diagonal_transition_distances(
        texts, a, b, np.full(len(a), 2 * size)
    )
    for limits in (exact, np.maximum(exact - 1, 0), np.full(len(a), size // 8)):
        expected = np.where(exact <= limits, exact, TOO_FAR).tolist()
        assert edit_distances(texts, a, b, limits).tolist() == expected
        assert (
            edit_distance._bit_parallel_distances(texts, a, b, limits).tolist()
            == expected
        )
        for pair in range(0, len(a), 3):
            assert (
                edit_distance._bit_parallel_distances(
                    texts, a[[pair]], b[[pair]], limits[[pair]]
                )
                == expected[pair]
            )


def test_batched_embedding_matches_reference_walk_samples():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(Random(n), n * n) for n in range(1, 25, 3)
    ]
    sizes, samples = embed(pa.array(texts))
    assert sizes.tolist() == list(map(len, texts))
    assert samples.tolist() == [
        [compute_reference_walk_samples(text, walk) for walk in range(WALKS)]
        for text in texts
    ]


def test_similarity_decreases_with_edit_distance(spark):
    rng, rank_by_pair = Random(1), {}
    for text in (generate_text(rng, rng.randint(100, 900)) for _ in range(20)):
        half_replaced = (
            text[: len(text) // 2] + generate_text(rng, 900)[: len(text) // 2]
        )
        for rank, other in enumerate(
            [
                text,
                apply_random_edits(rng, text, 1),
                apply_random_edits(rng, text, 8),
                half_replaced,
                text[::-1],
            ]
        ):
            rank_by_pair[text, other] = rank
    rank_by_pair |= {(None, ""): 0, ("", "a"): 5}
    pairs_df = create_df(
        spark,
        {"a": "string", "b": "string", "rank": "int"},
        [(*p, rank) for p, rank in rank_by_pair.items()],
    )
    similarities = collect_rows(
        pairs_df.select(
            "rank", fingerprint_similarity(fingerprint(col("a")), fingerprint(col("b")))
        )
    )
    identical, one_edit, eight_edits, half_replaced, other, empty = (
        mean(v for rank, v in similarities if rank == n) for n in range(6)
    )
    assert (
        1
        == identical
        > one_edit
        > eight_edits
        > 0.6
        > half_replaced
        > 0.5
        > 0.15
        > other
        > empty
        == 0
    )


@pytest.mark.parametrize("max_share", [0.02, EditDistanceJoin.max_share])
def test_links_near_duplicates_with_exact_edit_distance(spark, max_share):
    rng = Random(2)
    originals = [generate_text(rng, 20 + 3 * n) for n in range(40)]
    texts = originals + [
        apply_random_edits(rng, text, 1 + n % 3) for n, text in enumerate(originals)
    ]
    texts += [text[:-40] + "#" * 40 for text in originals]
    links = collect_rows(
        EditDistanceJoin(max_share).links(documents(spark, enumerate(texts)))
    )
    expected = [(n, n + 40, levenshtein(texts[n], texts[n + 40])) for n in range(40)]
    expected += [(n, n + 80, 40) for n in range(40)]
    expected += [
        (n, n + 40, levenshtein(texts[n], texts[n + 40])) for n in range(40, 80)
    ]
    expected = {
        (a, b, edits)
        for a, b, edits in expected
        if edits <= max_share * max(len(texts[a]), len(texts[b]))
    }
    assert set(links) <= expected
    assert len(links) >= 0.95 * len(expected) > 30


def test_default_threshold_links_copy_with_modified_suffix(spark):
    text = generate_text(Random(4), 300)[:1000]
    # The overwritten suffixes are synthetic test data.
    texts = [text, text[:-90] + "#" * 90, text[:-110] + "%" * 110]
    assert collect_rows(
        EditDistanceJoin().links(documents(spark, enumerate(texts)))
    ) == [(0, 1, 90)]


def test_reworded_copies_are_linked_at_any_length(spark):
    rng = Random(5)
    originals = [
        generate_text(rng, num_words)
        for num_words in (200, 1000, 5000, 20_000)
        for _ in range(4)
    ]
    copies = [
        replace_random_words(rng, text, len(text.split()) // 100) for text in originals
    ]
    links_df = EditDistanceJoin().links(documents(spark, enumerate(originals + copies)))
    assert sorted(collect_rows(links_df, "doc_a", "doc_b")) == [
        (n, n + 16) for n in range(16)
    ]


def test_segment_hashes_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(Random(n), n**3) for n in range(1, 9)
    ]
    unbatched_hashes = [
        fingerprints._hash_segments(pa.array([text]), 24)[0].tolist() for text in texts
    ]
    assert fingerprints._hash_segments(pa.array(texts), 24).tolist() == unbatched_hashes


def test_handles_multi_tile_cluster_and_edge_case_rows(shuffling_spark):
    text = generate_text(Random(3), 200)
    edge_case_rows = make_edge_case_rows()
    cluster_rows = [(n, f"{text[:n]}#{text[n + 1 :]}") for n in range(30)]
    rows = [
        *cluster_rows,
        (99, edge_case_rows[8][1].replace("ka", "k", 1)),
        *edge_case_rows,
    ]
    pairs = combinations(range(len(rows)), 2)
    links = [
        (a, b) for a, b in pairs if b < 30 or (rows[a][1] or "") == (rows[b][1] or "")
    ] + [(30, 39)]
    join = EditDistanceJoin(block_bytes=30_000)
    classes_df = join.keyed_classes(documents(shuffling_spark, rows))
    assert collect_row_counts(classes_df.drop("row_key")) == Counter(
        compute_expected_classes(rows, links)
    )
    assert len(collect_row_counts(classes_df, "row_key")) == len(
        {(doc_id, text or "") for doc_id, text in rows}
    )
    assert collect_rows(join.classes(documents(shuffling_spark, []))) == []


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab 🙂", max_size=60), min_size=2, max_size=5), st.integers(0, 40)
)
def test_edit_bounds_reject_the_same_pairs_as_edit_distances(texts, limit):
    a, b = np.array(list(combinations(range(len(texts)), 2))).T
    limits = np.full(len(a), limit)
    exact = edit_distances(texts, a, b, limits)
    bounds = edit_distance.edit_bounds(texts, a, b, limits)
    assert (bounds == TOO_FAR).tolist() == (exact == TOO_FAR).tolist()
    assert ((exact <= bounds) & (bounds <= limits)).all()


def test_edit_bounds_accept_reworded_copies_without_computing_exact_distance(
    monkeypatch,
):
    rng = Random(6)
    text = generate_text(rng, 600)
    texts = [replace_random_words(rng, text, 12) for _ in range(6)]
    a, b = np.array(list(combinations(range(len(texts)), 2))).T
    limits = np.full(len(a), len(text) // 10)
    exact = edit_distances(texts, a, b, limits)
    monkeypatch.setattr(edit_distance, "edit_distances", lambda *_: TOO_FAR)
    assert (exact > 0).all() and (
        exact <= edit_distance.edit_bounds(texts, a, b, limits)
    ).all()


def test_tiling_overlapping_cliques_limits_replication_and_covers_all_pairs_across_waves(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "_WAVE_BYTES", 1)
    docs_df = documents(spark, [(n, f"text {n}") for n in range(300)])
    nodes_df = docs_df.select("doc_id", tiles.row_key().alias("row_key")).withColumns(
        {"node": expr("binary(string(1000 + doc_id))"), "n_bytes": lit(8)}
    )
    # Cliques of ten nodes, each extended with the first node of the next clique.
    members = [
        (n, leader)
        for leader in range(0, 300, 10)
        for n in range(leader, min(leader + 11, 300))
    ]
    encoded_members = [
        tuple(str(1000 + n).encode() for n in member) for member in members
    ]
    cliques_df = create_df(
        spark, {"node": "binary", "leader": "binary"}, encoded_members
    )
    candidates = tiles.Candidates(
        docs_df,
        nodes_df,
        tiles.deduplicate_nodes(nodes_df),
        cliques_df,
        block_bytes=25_000,
    )

    def emit_all_pairs_and_self_pairs(batch, sides):
        indices = range(len(batch))
        pairs = [
            (a, b)
            for left, right in sides
            for a in indices[left]
            for b in indices[right]
            if a < b
        ]
        a, b = np.array(pairs + list(zip(indices, indices))).T
        return a, b, a

    pair_counts = collect_row_counts(
        candidates.links(emit_all_pairs_and_self_pairs, "row_no"), "doc_a", "doc_b"
    )
    assert {
        pair_counts[a, b]
        for (a, leader_a), (b, leader_b) in combinations(members, 2)
        if leader_a == leader_b
    } == {1}
    assert sum(pair_counts[n, n] for n in range(300)) < 4 * 300


def test_band_narrows_and_exits_early_when_edit_limit_is_exceeded(monkeypatch):
    rng = Random(7)
    band_widths = []
    original_advance = edit_distance._advance
    text = generate_text(rng, 4000)[:10_000]

    def spy_advance(vectors, masks, tops):
        band_widths.append(vectors.shape[1])
        return original_advance(vectors, masks, tops)

    monkeypatch.setattr(edit_distance, "_advance", spy_advance)
    # Synthetic test data: corrupt every fourth character.
    corrupted = "".join(char if pos % 4 else "#" for pos, char in enumerate(text))
    assert edit_distances(
        [text, corrupted], *np.array([[0], [1], [1000]])
    ).tolist() == [TOO_FAR]
    assert 0 < len(band_widths) * edit_distance._LEG < len(text) / 2
    assert band_widths[-1] <= 2 < 10 < max(band_widths)


@pytest.mark.parametrize("letters", [2, 126, 127, 3000])
def test_bit_parallel_distances_handle_mixed_lengths_and_alphabet_sizes(
    letters, monkeypatch
):
    rng, texts = Random(letters), []
    alphabet = "".join(chr(0x4E00 + n) for n in range(letters - 1))
    # The random, edited and truncated texts are synthetic test data.
    for size in (1, 31, 64, 130, 400):
        text = "".join(rng.choices(alphabet + "#", k=size))
        for variant in (
            apply_random_edits(rng, text, size // 5),
            text[size // 3 :],
            text[size // 4 :] + text[: size // 4],
        ):
            texts += [text, variant, variant, text]
    texts += [alphabet, "#"]
    a, b = np.tile(np.arange(len(texts)).reshape(-1, 2).T, 3)
    exact = np.array([levenshtein(*pair) for pair in zip(texts[::2], texts[1::2])])
    limits = np.concatenate((exact, np.maximum(exact - 1, 0), 2 * exact))
    exact = np.tile(exact, 3)
    expected = np.where(exact <= limits, exact, TOO_FAR).tolist()
    assert (
        edit_distance._bit_parallel_distances(texts, a, b, limits).tolist() == expected
    )
    monkeypatch.setattr(edit_distance, "_MASKS_AT_ONCE", 1)
    assert (
        edit_distance._bit_parallel_distances(texts, a, b, limits).tolist() == expected
    )


def test_rejecting_dissimilar_pair_scans_few_diagonals(monkeypatch):
    rng = Random(8)
    diagonal_counts = []
    original_common_prefixes = edit_distance._common_prefixes
    text = generate_text(rng, 1000)

    def spy_common_prefixes(code_points, starts_a, starts_b, max_lengths):
        diagonal_counts.append(max_lengths.size)
        return original_common_prefixes(code_points, starts_a, starts_b, max_lengths)

    monkeypatch.setattr(edit_distance, "_common_prefixes", spy_common_prefixes)
    pair = np.array([[0], [1], [len(text) // 10]])
    assert edit_distance.edit_bounds(
        [text, replace_random_words(rng, text, 300)], *pair
    ).tolist() == [TOO_FAR]
    assert sum(diagonal_counts) < len(text)


def test_multi_step_embedding_of_long_texts_matches_single_step_reference(monkeypatch):
    monkeypatch.setattr(fingerprints, "_WALKERS_AT_ONCE", 16)
    texts = [
        generate_text(Random(n), 1000)[:size]
        for n, size in enumerate([300, 700, 1500, *range(2100, 3000, 100)])
    ]
    texts += ["a" * 3000, "", "\0🙂þ" * 900]
    assert embed(pa.array(texts))[1].tolist() == [
        [compute_reference_walk_samples(text, walk) for walk in range(WALKS)]
        for text in texts
    ]


def test_similarity_handles_mixed_lengths_and_nulls_in_one_batch(spark):
    text = generate_text(Random(9), 2000)
    text_fingerprints = fingerprints.compute_fingerprints(
        pa.array([text[:size] for size in (0, 1, 40, 900, 1000, 9000)])
    )
    pairs = [
        (a, b) for a in [*text_fingerprints, None] for b in [*text_fingerprints, None]
    ]
    actual_df = create_df(spark, {"a": "string", "b": "string"}, pairs).withColumn(
        "near", fingerprint_similarity(col("a"), col("b"))
    )
    assert collect_row_counts(actual_df) == Counter(
        (a, b, a and b and fingerprints.compute_similarity(b, a)) for a, b in pairs
    )
    assert (
        fingerprints.compute_similarities([], []).tolist()
        == fingerprints.compute_fingerprints(pa.array([], pa.string()))
        == []
    )
