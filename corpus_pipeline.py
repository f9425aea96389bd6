"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last return a DataFrame of
documents. `sf_dir` is the table directory described in `skyvigil.llm.queries`.

All stages treat null text as empty, process long texts without truncation, handle rows with a null id
like any other document, pass extra columns through unchanged, and return no rows for empty input.

Usage: `spark-submit corpus_pipeline.py TABLES SEQUENCES`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from skyvigil.llm import queries
from skyvigil.llm.decontamination import ContaminationSearch
from skyvigil.llm.jaccard_join import ChosenPathJoin
from skyvigil.llm.secret_scan import MASK
from skyvigil.session import get_session
from skyvigil.sources.scratch import scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels and drop toxic documents. Duplicate rows are kept or dropped together."""
    return queries.train_toxicity_model(spark, docs, sf_dir).without_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each cluster of exact and near duplicates. Empty texts form one cluster."""
    return ChosenPathJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak a benchmark item. Duplicate rows are kept or dropped together."""
    return ContaminationSearch().without_leaks(
        docs, queries.load_benchmark_items(spark, sf_dir)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in each document and update `n_chars`. No rows are dropped."""
    redacted = queries.train_secret_scanner(docs).redact(docs, path="source")
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into training sequences, recording the document boundaries."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the sequences.

    Each stage's output is checkpointed to shared storage, so losing an executor recomputes at most
    one stage. A stage's scratch tables are deleted when it finishes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as job_scratch:
        for _, stage in cleaning_stages:
            with scratch_scope(spark) as stage_scratch:
                docs = stage_scratch.keep(stage(spark, docs, sf_dir))
        return job_scratch.keep(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark"
    )
    parser.add_argument("sequences", help="a new folder for the result")
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.tables).write.parquet(args.sequences)


if __name__ == "__main__":
    main()
