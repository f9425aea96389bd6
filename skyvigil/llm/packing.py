"""Sequence packing: concatenate the documents' tokens and split the stream into training sequences.

The first pass tokenizes each partition and records the token offset of each block of documents within
it. Prefix sums over the partition totals convert these to global offsets. The second pass splits each
block at multiples of the sequence length. Only the partial sequences at either end of a block are
shuffled, to be merged with those of neighbouring blocks: about 1% of the tokens.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, xxhash64

from skyvigil.llm.batches import (
    SLICE_BYTES,
    Batches,
    to_binary_array,
    to_list_array,
    slice_batches,
)
from skyvigil.llm.jobs import WIDE_ROW_OPTIONS, select_texts, workspace
from skyvigil.llm.tokenizing import Vocabulary

_BLOCK_SCHEMA = """part int, before bigint, total bigint, ids binary,
    docs array<struct<doc_id: bigint, before: bigint, tokens: bigint>>"""

# The fragment of a block that falls in sequence window `w`: its tokens from `w.low` to `w.high`.
_FRAGMENT_SQL = """named_struct(
    'sequence_id', w.sequence_id,
    'n_tokens', w.high - w.low,
    'ids', substring(all_ids, 4 * w.low + 1, 4 * (w.high - w.low)),
    'pieces', transform(
        filter(docs, d -> d.before < w.high AND d.before + d.tokens > w.low),
        d -> named_struct(
            'offset', greatest(d.before, w.low) - w.opening,
            'length', least(d.before + d.tokens, w.high) - greatest(d.before, w.low),
            'doc_id', d.doc_id,
            'start', greatest(w.low - d.before, 0),
            'doc_tokens', d.tokens)))"""


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int,
    eos_id: int,
    *,
    pad_id: int = 0,
    ordered: bool = True,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return one row per packed sequence: zero-based `sequence_id`, `n_tokens`, `ids` and `pieces`.

    Each document contributes its token ids followed by `eos_id`. Every sequence but the last has `length`
    tokens. The last is padded with `pad_id`, unless its `n_tokens` is a power of two. `ids` is encoded as
    little-endian uint32. `pieces` records the document boundaries: each piece has its `offset` and `length`
    in the sequence, its `doc_id`, its token offset within the document (`start`), and `doc_tokens`.

    Documents are sorted by `doc_id`, nulls first, with ties broken by text hash, so the result does not
    depend on the cluster. `ordered=False` keeps the input order and avoids shuffling the texts.

    A null or empty text produces only `eos_id`, a long text spans several sequences, and duplicate rows
    are each packed. Empty input produces no sequences.
    """
    if length < 1:
        raise ValueError("a sequence holds at least one token")
    texts = select_texts(docs)
    if ordered:
        texts = texts.orderBy("doc_id", xxhash64("text"))
    with workspace(docs.sparkSession) as scope:
        blocks = scope.keep(
            _tokenize_blocks(texts, vocabulary, eos_id, block_bytes),
            {**WIDE_ROW_OPTIONS, "compression": "zstd"},
        )

    fragments = _split_into_fragments(
        blocks.join(broadcast(_partition_offsets(blocks)), "part"), length
    )
    merged = (
        fragments.filter(f"n_tokens < {length}")
        .groupBy("sequence_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            expr("array_sort(collect_list(struct(pieces, ids))) AS fragments"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(fragments.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
            "flatten(fragments.pieces) AS pieces",
        )
    )
    padded_sql = f"rpad(ids, {4 * length}, X'{pad_id.to_bytes(4, 'little').hex()}')"
    merged = merged.withColumn(
        "ids", expr(f"if(bit_count(n_tokens) = 1, ids, {padded_sql})")
    )
    return fragments.filter(f"n_tokens = {length}").unionByName(merged)


def _tokenize_blocks(
    texts: DataFrame, vocabulary: Vocabulary, eos_id: int, block_bytes: int
) -> DataFrame:
    """Tokenize consecutive documents into one row per block, with its token offset (`before`) in partition `part`."""
    get_encoder = vocabulary.encoder(texts.sparkSession)

    def encode_partition(batches: Batches) -> Batches:
        part = pa.array([TaskContext.get().partitionId()], pa.int32())
        start = 0
        for batch in slice_batches(batches, "text", block_bytes):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets += np.arange(len(offsets))
            docs = to_list_array(
                [0, len(batch)],
                doc_id=batch["doc_id"],
                before=offsets[:-1],
                tokens=np.diff(offsets),
            )
            packed = to_binary_array(ids, [0, len(ids)])
            yield pa.record_batch(
                {
                    "part": part,
                    "before": [start],
                    "total": [len(ids)],
                    "ids": packed,
                    "docs": docs,
                }
            )
            start += len(ids)

    return texts.mapInArrow(encode_partition, _BLOCK_SCHEMA)


def _partition_offsets(blocks: DataFrame) -> DataFrame:
    """Compute the global token offset of each partition. Collects only one row per first-pass task."""
    totals = sorted(blocks.groupBy("part").agg(F.sum("total")).collect())
    offsets = list(accumulate((total for _, total in totals), initial=0))[:-1]
    parts = pa.array([part for part, _ in totals], pa.int32())
    return blocks.sparkSession.createDataFrame(
        pa.table({"part": parts, "earlier": pa.array(offsets, pa.int64())})
    )


def _split_into_fragments(blocks: DataFrame, length: int) -> DataFrame:
    """Split each block into one fragment per sequence that it overlaps.

    The block is sliced before it is exploded, and its ids are bound to a lambda variable. Otherwise
    Spark would copy all of the ids for every window.
    """
    seq_start_sql = f"number * {length} - start"
    windows_sql = f"""transform(
        sequence(start div {length}, (start + total - 1) div {length}),
        number -> named_struct('sequence_id', number, 'opening', {seq_start_sql},
            'low', greatest({seq_start_sql}, 0), 'high', least({seq_start_sql} + {length}, total)))"""
    fragments_sql = f"transform(array(ids), all_ids -> transform({windows_sql}, w -> {_FRAGMENT_SQL}))[0]"
    return blocks.withColumn("start", expr("earlier + before")).selectExpr(
        f"inline({fragments_sql})"
    )
