import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from skyvigil.llm.batches import (
    get_bytes_and_offsets,
    chunk_by_size,
    slice_batches_by_group,
)
from skyvigil.llm.words import TokenizedTexts


@settings(deadline=None)
@given(st.lists(st.text("aAbß1é́_ -\n\0🙂", max_size=30), max_size=6))
def test_words_are_alphanumeric_runs_with_context_independent_hashes(texts):
    tokenized = TokenizedTexts(texts)
    expected = [regex.findall(r"[\p{L}\p{N}\p{M}]+", text.casefold()) for text in texts]
    words = tokenized.spelled(np.arange(len(tokenized.starts)))
    assert [
        words[start:end] for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ] == expected
    assert tokenized.hashes().tolist() == [
        TokenizedTexts([word]).hashes()[0] for word in words
    ]
    assert len(set(tokenized.hashes().tolist())) == len(set(words))


def test_each_ideograph_is_a_word():
    assert TokenizedTexts(["ab漢字c"]).spelled(np.arange(4)) == ["ab", "漢", "字", "c"]


def test_reads_bytes_from_sliced_string_and_large_string_arrays():
    for arrow_type in (pa.string(), pa.large_string()):
        data, offsets = get_bytes_and_offsets(
            pa.array(["skip", "é", "", "xy"], arrow_type)[1:]
        )
        assert (data.tobytes(), offsets.tolist()) == ("éxy".encode(), [0, 2, 2, 4])


def test_only_last_item_of_chunk_exceeds_size_limit():
    assert list(chunk_by_size(np.array([4, 4, 50, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert list(chunk_by_size(np.array([], int), 10)) == []


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7), st.integers(1, 20))
def test_groups_are_never_split_across_output_batches(keys, batch_rows, limit):
    table = pa.table(
        {
            "key": pa.array(sorted(keys), pa.int64()),
            "text": pa.array(["ab"] * len(keys), pa.string()),
        }
    )
    keys_per_batch = [
        batch["key"].to_pylist()
        for batch in slice_batches_by_group(
            table.to_batches(batch_rows), "key", "text", limit
        )
    ]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))
