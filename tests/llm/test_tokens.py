"""Tests for token encoding, counting and packing, using direct tokenizer library calls as the reference."""

import zlib
from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lower

from skyvigil.llm import queries
from skyvigil.llm.packing import pack_sequences
from skyvigil.llm.token_counts import count_tokens
from skyvigil.llm.tokenizing import Encoder, Vocabulary, tokenizer_path
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import collect_row_counts, collect_rows

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

FRAGMENTS = [
    *" \n\t\r.,'_▁é́\xa0\x85 Σ1字🙂\0",
    "  ",
    "a",
    "The",
    "'s",
    "<s>",
    "</s>",
    "<|endoftext|>",
    " of",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=30
)


@cache
def plain(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def load_vocabulary(name: str) -> Vocabulary:
    return Vocabulary.load(tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(load_vocabulary(name).library, load_vocabulary(name).content)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encoder(name).cuts_texts
    assert encode_texts(encoder(name), texts) == list(map(plain(name), texts))


def test_multi_word_token_disables_text_splitting():
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(BYTES))
    tokenizer.add_tokens(["New York"])
    full_text_encoder = Encoder("tokenizers", tokenizer.to_str().encode())
    assert not full_text_encoder.cuts_texts
    assert encode_texts(full_text_encoder, ["in New York", ""]) == [
        tokenizer.encode("in New York").ids,
        [],
    ]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr("skyvigil.llm.tokenizing._REMEMBERED_BYTES", 500)
    for seed in range(5):
        text = generate_text(Random(seed), 100)
        assert encode_texts(encoder(PIECES), [text]) == [plain(PIECES)(text)]


def test_encodes_only_distinct_cache_misses_and_caches_per_tokenizer(
    shuffling_spark, tmp_path
):
    def get_actual_counts(rows: list[tuple], name: str) -> Counter:
        return collect_row_counts(
            count_tokens(
                documents(shuffling_spark, rows), load_vocabulary(name), str(tmp_path)
            )
        )

    def get_expected_counts(rows: list[tuple], name: str, cached: bool) -> Counter:
        return Counter(
            (i, len((text or "").encode()), len(plain(name)(text or "")), cached)
            for i, text in rows
        )

    initial_rows = make_edge_case_rows()
    new_rows = [(1, "a new text"), (2, "a new text")]
    assert get_actual_counts(initial_rows, PIECES) == get_expected_counts(
        initial_rows, PIECES, False
    )
    assert get_actual_counts(initial_rows + new_rows, PIECES) == get_expected_counts(
        initial_rows, PIECES, True
    ) + get_expected_counts(new_rows, PIECES, False)
    assert get_actual_counts(new_rows, WORDS) == get_expected_counts(
        new_rows, WORDS, False
    )
    assert get_actual_counts([], WORDS) == Counter()
    assert (
        shuffling_spark.read.parquet(str(tmp_path)).count()
        == len({text or "" for _, text in initial_rows}) + 2
    )


def test_texts_equal_after_normalisation_share_cache_entry(spark, tmp_path):
    docs_df = documents(spark, [(1, "Two Words"), (2, "two words")])
    counts_df = count_tokens(
        docs_df, load_vocabulary(PIECES), str(tmp_path), normalise=lower
    )
    assert (
        collect_rows(counts_df, "n_tokens") == [(len(plain(PIECES)("two words")),)] * 2
    )
    assert spark.read.parquet(str(tmp_path)).count() == 1


@pytest.mark.parametrize(
    ("length", "block_bytes", "ordered"), [(64, 50, True), (500, 1 << 20, False)]
)
def test_packs_concatenated_documents_into_fixed_length_sequences(
    wide_spark, length, block_bytes, ordered
):
    rows = make_edge_case_rows(3000) + [
        (n, generate_text(Random(n), n % 7)) for n in range(80)
    ]
    docs_df = documents(wide_spark, rows)
    packed_df = pack_sequences(
        docs_df,
        load_vocabulary(WORDS),
        length,
        2,
        pad_id=7,
        ordered=ordered,
        block_bytes=block_bytes,
    )
    sequences = sorted(collect_rows(packed_df))
    unpacked_docs = []
    assert [sequence[0] for sequence in sequences] == list(range(len(sequences)))
    assert {sequence[1] for sequence in sequences[:-1]} == {length}
    for _, n_tokens, data, pieces in sequences:
        ids, offset = np.frombuffer(data, "<u4").tolist(), 0
        for piece in pieces:
            if piece["start"] == 0:
                unpacked_docs.append((piece["doc_id"], piece["doc_tokens"], []))
            assert (piece["offset"], piece["start"], piece["doc_id"]) == (
                offset,
                len(unpacked_docs[-1][2]),
                unpacked_docs[-1][0],
            )
            unpacked_docs[-1][2].extend(
                ids[offset : (offset := offset + piece["length"])]
            )
        assert (offset, ids[offset:]) == (n_tokens, [7] * (length - n_tokens))
    expected_docs = [
        (doc_id, len(ids), ids)
        for doc_id, text in rows
        for ids in [(*plain(WORDS)(text or ""), 2)]
    ]
    assert Counter(
        (doc_id, size, tuple(ids)) for doc_id, size, ids in unpacked_docs
    ) == Counter(expected_docs)
    if ordered:
        assert [doc[0] for doc in unpacked_docs] == [
            None,
            None,
            *sorted(row[0] for row in rows if row[0] is not None),
        ]


@pytest.mark.parametrize(
    ("count", "sizes"), [(0, []), (3, [8]), (4, [4]), (8, [8]), (9, [8, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, count, sizes):
    packed_df = pack_sequences(
        documents(spark, [(n, None) for n in range(count)]),
        load_vocabulary(WORDS),
        8,
        2,
    )
    assert [
        len(ids) // 4
        for _, ids in sorted(collect_rows(packed_df, "sequence_id", "ids"))
    ] == sizes


def test_queries_match_reference_tokenizers_on_sample_data(spark, small_dir):
    texts = dict(
        collect_rows(
            queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    )
    counts = {i: len(plain(PIECES)(text)) for i, text in texts.items()}
    expected = [
        (i, len(texts[i].encode()), count, count > 4096)
        for i, count in sorted(counts.items())
    ]
    assert sorted(collect_rows(queries.token_counts(spark, small_dir))) == expected

    ids = {i: np.array([*plain(WORDS)(text), 2], "<u4") for i, text in texts.items()}
    pieces = collect_rows(queries.packed_pieces(spark, small_dir))
    assert sum(piece[2] for piece in pieces) == sum(map(len, ids.values()))
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (checksum, doc_tokens) == (
            zlib.crc32(ids[doc_id][start : start + length]),
            len(ids[doc_id]),
        )
