"""Tests for the corpus pipeline. The toxic text and the credential are synthetic test data."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from skyvigil.llm.secret_scan import MASK
from skyvigil.sources.scratch import materialize
from tests.llm.support import documents, generate_text, replace_random_words
from tests.support import create_df, collect_rows

RANDOM = Random(7)
ITEM = generate_text(RANDOM, 40)
ORIGINAL = generate_text(RANDOM, 200)
TOKEN = f"{RANDOM.getrandbits(160):040x}"
ROWS = [
    (1, "You are an idiot and a moron."),
    (2, f"{ORIGINAL} You idiot, you moron."),
    (3, ORIGINAL),
    (3, ORIGINAL),
    (4, replace_random_words(RANDOM, ORIGINAL, 2)),
    (5, f"{generate_text(RANDOM, 100)} {ITEM}"),
    (6, f'{generate_text(RANDOM, 30_000)} token = "{TOKEN}"'),
    (7, None),
    (8, ""),
    (None, generate_text(RANDOM, 50)),
]


def write_tables(spark, data_dir, rows: list[tuple]) -> str:
    tables = {
        "documents": documents(spark, rows).withColumns(
            {
                "lang": lit("xx"),
                "source": expr("string(NULL)"),
                "n_chars": expr("bigint(length(text))"),
            }
        ),
        "labels": create_df(spark, {"doc_id": "bigint", "toxic": "int"}, []),
        "benchmark": create_df(
            spark, {"item_id": "bigint", "text": "string"}, [(1, ITEM)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, ROWS)
    docs_df = raw_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [
        [3, 3, 4, 5, 6, 7, 8, None],
        [3, 5, 6, 7, None],
        [3, 6, 7, None],
        [3, 6, 7, None],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.schema == raw_df.schema
        assert Counter(collect_rows(docs_df, "doc_id", "score")) == Counter(
            (doc_id, "theirs") for doc_id in expected_ids
        )
    redacted = dict(ROWS)[6].replace(TOKEN, MASK)
    texts = {
        doc_id: (text, n_chars)
        for doc_id, text, n_chars in collect_rows(docs_df, "doc_id", "text", "n_chars")
    }
    assert (texts[3], texts[6], texts[7]) == (
        (ORIGINAL, len(ORIGINAL)),
        (redacted, len(redacted)),
        (None, None),
    )


@pytest.mark.parametrize(("rows", "packed"), [(ROWS, {3, 6, 7, None}), ([], set())])
def test_full_pipeline_packs_retained_documents(spark, tmp_path, rows, packed):
    sequences_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    assert {
        piece["doc_id"]
        for (pieces,) in collect_rows(sequences_df, "pieces")
        for piece in pieces
    } == packed
