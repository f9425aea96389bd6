"""Synthetic documents and simple reference implementations of the operators."""

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import find_connected_components, create_df

# Column names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "score row_key node doc digest start size part ids gaps found path n_bytes class_id c".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "one",
    "nul\0inside",
    "ǅ İstanbul ΟΔΟΣ Straße ﬁ",
    "漢字とかな 🙂🙂 é",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of `doc_id` and `text`, with extra columns to expose name collisions."""
    docs = create_df(spark, {"doc_id": "bigint", "text": "string"}, rows).repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("theirs")))


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows with edge-case texts, a very long text, extreme and null IDs, and three identical rows."""
    duplicate_row = (-5, generate_text(Random(-5), 40))
    boundary_rows = [
        (2**63 - 1, generate_text(Random(-6), long_text_words)),
        (-(2**63), None),
        (None, "no id"),
        (None, None),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, -100), *boundary_rows, *[duplicate_row] * 3]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate random pseudo-words with a skewed frequency distribution."""
    syllables = ["ka", "lo", "mi", "ne", "pu", "ré", "sa", "ti", "vo", "zu"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Return `text` with `num_replacements` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def compute_expected_classes(
    rows: list[tuple], edges: list[tuple[int, int]]
) -> list[tuple]:
    """Return each row's ID, its connected component's minimum ID and its degree. Edges are row index pairs."""
    components = find_connected_components(range(len(rows)), edges)
    return [
        (
            doc_id,
            min(
                (
                    rows[member][0]
                    for member in components[index]
                    if rows[member][0] is not None
                ),
                default=None,
            ),
            sum(index in edge for edge in edges),
        )
        for index, (doc_id, _) in enumerate(rows)
    ]


def query_documents_with_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the `documents` table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(sql))
