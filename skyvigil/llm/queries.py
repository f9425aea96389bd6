"""Predefined queries that run each operator with its production parameters on a directory of Parquet tables.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, toxic) and `benchmark`
(item_id, text). Vocabulary files are read from the directory set by `TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from skyvigil.llm.decontamination import ContaminationSearch, split_question_answer
from skyvigil.llm.jaccard_join import ChosenPathJoin
from skyvigil.llm.licences import scan_licences
from skyvigil.llm.packing import pack_sequences
from skyvigil.llm.secret_examples import generate_seed_findings
from skyvigil.llm.secret_scan import SecretScanner, build_corpus_dictionary
from skyvigil.llm.substring_dedup import remove_repeated_strings
from skyvigil.llm.token_counts import count_tokens
from skyvigil.llm.tokenizing import Vocabulary, tokenizer_path
from skyvigil.llm.toxicity import ToxicityModel
from skyvigil.sources.scratch import Scratch

CONTEXT_TOKENS = 4096
END_OF_DOCUMENT = 2
COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout set."""
    return ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )


def train_secret_scanner(docs: DataFrame) -> SecretScanner:
    """Train a secret scanner on the seed findings, using a dictionary built from `docs`."""
    dictionary = build_corpus_dictionary(docs)
    return SecretScanner.fit(
        generate_seed_findings(docs.sparkSession, dictionary), dictionary
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items, split into questions and answers."""
    return split_question_answer(read_table(spark, data_dir, "benchmark"))


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack `docs` into sequences of the model's context length."""
    return pack_sequences(
        docs,
        Vocabulary.load(tokenizer_path(PACKING_VOCABULARY)),
        CONTEXT_TOKENS,
        END_OF_DOCUMENT,
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning per-document counts and a hash of the rest."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return ChosenPathJoin().classes(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate credential with the forest classifier's prediction, using `source` as the path."""
    docs = read_table(spark, data_dir, "documents")
    return train_secret_scanner(docs).findings(docs, path="source")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and whether it exceeds the context length. The cache starts empty."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load(tokenizer_path(COUNTING_VOCABULARY))
    with Scratch(spark) as cache:
        counts = count_tokens(docs, vocabulary, cache.path)
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scores = train_toxicity_model(spark, docs, data_dir).scores(docs)
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (document, benchmark item) pair in which the document leaks the item."""
    return ContaminationSearch().leaks(
        read_table(spark, data_dir, "documents"), load_benchmark_items(spark, data_dir)
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    sequences = build_training_sequences(read_table(spark, data_dir, "documents"))
    return sequences.selectExpr("sequence_id", "ids", "inline(pieces)").selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(ids, 4 * offset + 1, 4 * length)) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
