"""Token counting with a digest-keyed cache, so that each distinct text is encoded only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, sha2, unhex, xxhash64

from skyvigil.llm.batches import Batches, slice_batches
from skyvigil.llm.jobs import select_texts, sanitize_text, workspace
from skyvigil.llm.tokenizing import Vocabulary
from skyvigil.operators.joins import broadcast_row_limit, skew_join
from skyvigil.operators.sequences import first_per_key
from skyvigil.sources import files
from skyvigil.sources.scratch import materialize, materialize_with_count

_CACHE_SCHEMA = "digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and a cache hit flag (`cached`) for each row of `docs`.

    `cache_dir` stores counts keyed by tokenizer version and SHA-256 of the normalised text. The digests
    are joined to the cache, each distinct uncached text is encoded once, and the new counts are appended.
    A fully cached run therefore starts no Python workers and shuffles no text. Jobs that share a cache
    may append duplicate entries, which is harmless.

    Normalisation replaces null with an empty string and repairs invalid UTF-8, which changes no count.
    `normalise` can apply further steps, such as unifying line endings. The counts then refer to the
    normalised text.

    Empty texts have 0 tokens, and long texts are not truncated. Null ids and duplicate rows are kept.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer={vocabulary.version}"
    files.make_folder(spark, cache_path)

    def read_cache() -> DataFrame:
        return spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)

    texts = select_texts(docs)
    if normalise:
        texts = texts.withColumn("text", normalise(col("text"))).withColumn(
            "text", sanitize_text()
        )
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    digests = materialize(
        texts.selectExpr("doc_id", "digest", "bigint(octet_length(text)) AS n_bytes")
    )

    with workspace(spark) as scope:
        row_counts = digests.groupBy(
            "digest", xxhash64("doc_id").alias("holder")
        ).count()
        representatives = (
            row_counts.groupBy("digest")
            .agg(expr("min(struct(count, holder)) AS one"))
            .select("digest", "one.*")
        )
        misses, miss_count = materialize_with_count(
            representatives.join(read_cache(), "digest", "left_anti")
        )
        if miss_count:
            _compute_token_counts(
                _get_uncached_texts(texts, misses, miss_count), vocabulary
            ).write.mode("append").parquet(cache_path)
        counts = scope.keep(
            read_cache()
            .join(digests.select("digest").distinct(), "digest", "left_semi")
            .distinct()
            .join(misses, "digest", "left")
            .selectExpr("digest", "n_tokens", "holder IS NULL AS cached")
        )
    with_counts = skew_join(digests, counts, ["digest"], right_rows=counts.count())
    return with_counts.select("doc_id", "n_bytes", "n_tokens", "cached")


def _get_uncached_texts(
    texts: DataFrame, misses: DataFrame, miss_count: int
) -> DataFrame:
    """Return one text per cache miss. Neither join strategy turns a heavily duplicated text into a hot key.

    If the misses can be broadcast and each identifies exactly one row, that row is selected without a shuffle.
    """
    if (
        miss_count <= broadcast_row_limit(misses)
        and misses.filter("count > 1").isEmpty()
    ):
        keyed_texts = texts.withColumn("holder", xxhash64("doc_id"))
        return keyed_texts.join(broadcast(misses), ["digest", "holder"], "left_semi")
    return first_per_key(texts, ["digest"], ["doc_id"]).join(
        misses.hint("merge"), "digest"
    )


def _compute_token_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    get_encoder = vocabulary.encoder(texts.sparkSession)

    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            _, offsets = get_encoder().encode(batch["text"])
            yield pa.record_batch(
                {"digest": batch["digest"], "n_tokens": np.diff(offsets)}
            )

    return texts.select("digest", "text").mapInArrow(count_batch_tokens, _CACHE_SCHEMA)
