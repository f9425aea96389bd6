import os
import re
from collections import Counter
from random import Random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyvigil.llm import bwt, queries, queries_sql, substring_dedup
from skyvigil.llm.batches import sizes_to_offsets
from skyvigil.llm.substring_dedup import remove_repeated_strings
from tests.llm.support import (
    documents,
    query_documents_with_duckdb,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)
from tests.support import assert_same_table, collect_rows

BYTE_STRINGS = st.lists(st.integers(2, 4), max_size=25).map(bytes)


def brute_force_dedup(rows: list[tuple], min_bytes: int) -> Counter:
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            first_doc_by_substring.setdefault(data[start : start + min_bytes], doc_id)
    results = Counter()
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1 if doc_id is not None else 0):
            if first_doc_by_substring[data[start : start + min_bytes]] < doc_id:
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results[
            doc_id,
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        ] += 1
    return results


def run_dedup(spark, rows: list[tuple], *dedup_args: int) -> Counter:
    results = collect_rows(remove_repeated_strings(documents(spark, rows), *dedup_args))
    return Counter(
        (i, size, tuple((s["start"], s["end"]) for s in spans), retained_bytes)
        for i, size, spans, retained_bytes in results
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=3), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_bwt_merge_returns_suffix_order_and_lcp_array(shards, depth):
    joined = [b"\1".join(strings) + b"\0" for strings in shards]
    text = b"".join(joined)
    offsets = sizes_to_offsets([len(shard) for shard in joined])
    transforms = bwt.transform(np.frombuffer(text, np.uint8), offsets)
    expected_bwt = (
        shard[pos - 1]
        for shard in joined
        for pos in sorted(range(len(shard)), key=lambda pos: shard[pos:])
    )
    assert transforms.tolist() == list(expected_bwt)

    lf_map = bwt.lf_mapping(transforms, offsets)
    interleave, lcp = bwt.merge(transforms, lf_map, depth)
    suffix_array = bwt.recover_suffix_array(transforms, lf_map, offsets)[interleave]
    prefixes = [
        re.split(b"[\0\1]", text[start : start + depth])[0] for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]


def test_handles_boundaries_and_edge_case_rows(spark):
    rng = Random(1)
    min_repeat = "".join(rng.choices("abcdef", k=50))
    other_text = generate_text(rng, 60)
    rows = [
        *make_edge_case_rows(),
        (1, f"<{min_repeat}> again in its own document <{min_repeat}>"),
        (2, f"[{min_repeat}]"),
        (3, f"({min_repeat[:49]})"),
        (4, other_text[:200]),
        (5, other_text[200:]),
        (6, other_text[170:230]),
        (7, min_repeat + min_repeat),
        (8, "é" * 40),
        (9, "©" + "é" * 25 + "è"),
        (None, min_repeat),
        (10, "a" * 70_000),
        (11, "a" * 70_001),
        (12, f"one of two texts with this id {min_repeat}"),
        (12, f"{min_repeat} and the other one"),
    ]
    assert run_dedup(spark, rows) == brute_force_dedup(rows, 50)


def test_high_frequency_passage_is_merged_in_multiple_rounds(shuffling_spark):
    rng = Random(2)
    passage = generate_text(rng, 30)
    rows = [
        (
            n,
            generate_text(rng, 5)
            + (replace_random_words(rng, passage, n % 2) if n % 3 == 0 else "")
            + generate_text(rng, 5),
        )
        for n in range(450)
    ]
    rows += [(500, passage)] * 100
    with mock.patch.object(
        substring_dedup, "_judge", wraps=substring_dedup._judge
    ) as spy_judge:
        assert run_dedup(shuffling_spark, rows, 12, 4096) == brute_force_dedup(rows, 12)
    assert spy_judge.call_count > 1


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert not run_dedup(spark, [])
    with pytest.raises(ValueError, match="min_bytes"):
        run_dedup(spark, [], 0)


def test_query_matches_reference_sql(spark, small_dir):
    expected = query_documents_with_duckdb(small_dir, queries_sql.REPEATED_STRINGS_SQL)
    assert_same_table(queries.repeated_strings(spark, small_dir).toArrow(), expected)
