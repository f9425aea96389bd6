import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from skyvigil.llm import decontamination, queries
from skyvigil.llm.bm25 import K1, B, Bm25Index
from skyvigil.llm.decontamination import ContaminationSearch, split_question_answer
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)
from tests.support import collect_row_counts, create_df, collect_rows, get_physical_plan

ITEMS_SCHEMA = {"item_id": "bigint", "question": "string", "answer": "string"}


@pytest.mark.parametrize(
    ("block_entries", "threshold"), [(1, 0.5), (8, 0.35), (8, 1.0), (1000, 0.6)]
)
def test_bm25_pruning_keeps_all_entries_above_threshold(block_entries, threshold):
    rng = Random(block_entries)

    def sample_words(max_words: int) -> list[int]:
        return [
            int(rng.paretovariate(0.4)) % 300 for _ in range(rng.randint(1, max_words))
        ]

    entries = [sample_words(20) for _ in range(90)]
    search_queries = [set(sample_words(80)) for _ in range(150)] + [
        set(entry) for entry in entries[:9]
    ]
    doc_freq = Counter(w for entry in entries for w in set(entry))
    mean_length = sum(map(len, entries)) / 90

    def bm25(query: set, entry: list[int]) -> float:
        length_norm = K1 * (1 - B + B * len(entry) / mean_length)
        idf = {
            word: math.log(1 + (90 - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            for word in entry
        }
        return sum(
            idf[word] * tf / (tf + length_norm)
            for word, tf in Counter(entry).items()
            if word in query
        )

    scores = {
        (q, e): bm25(query, entry) / bm25(set(entry), entry)
        for q, query in enumerate(search_queries)
        for e, entry in enumerate(entries)
    }
    index = Bm25Index([np.array(entry, np.uint64) for entry in entries], block_entries)
    query_ids, words = np.array(
        [
            (query_id, word)
            for query_id, query in enumerate(search_queries)
            for word in query
        ]
    ).T
    terms = index.terms(words.astype(np.uint64))
    actual = list(
        zip(*index.search(query_ids[terms >= 0], terms[terms >= 0], threshold))
    )
    expected = {pair: score for pair, score in scores.items() if score >= threshold}
    assert len(actual) == len(expected) >= 9
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in actual
    } == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("index_bytes", [4 << 20, 6000])
def test_detects_injected_items_at_any_offset_without_false_positives(
    spark, index_bytes
):
    rng = Random(2)
    items = [(n, generate_text(rng, 30), generate_text(rng, 10)) for n in range(40)]
    items += [
        (40, generate_text(rng, 15), generate_text(rng, 300)),
        (41, generate_text(rng, 20), None),
        (42, "ka", "lo"),
    ]
    item_texts = {n: f"{question} {answer or ''}" for n, question, answer in items}
    contaminated = {
        n: (
            n % 40,
            f"{generate_text(rng, n)} {item_texts[n % 40]} {generate_text(rng, n % 3)}",
        )
        for n in range(140)
    }
    contaminated |= {
        200: (1, item_texts[1].upper().replace(" ", "!! ")),
        201: (2, replace_random_words(rng, item_texts[2], 3)),
        202: (3, f"{generate_text(rng, 30_000)} {item_texts[3]}"),
        203: (40, f"{generate_text(rng, 50)} {item_texts[40]}"),
        204: (40, f"{items[40][1]} {generate_text(rng, 50)}"),
        301: (5, items[5][2]),
        None: (41, item_texts[41]),
    }
    clean_rows = [
        *make_edge_case_rows(),
        (300, " ".join(sorted(item_texts[4].split()))),
        (302, "ka lo"),
    ]
    docs = documents(
        spark,
        [(doc_id, text) for doc_id, (_, text) in contaminated.items()] + clean_rows,
    )
    benchmark = create_df(spark, ITEMS_SCHEMA, [*items, items[0], (None, None, None)])

    search = ContaminationSearch(index_bytes=index_bytes)
    actual = collect_rows(
        search.leaks(docs, benchmark),
        "doc_id",
        "item_id",
        "question_overlap",
        "answer_overlap",
    )
    assert Counter(row[:2] for row in actual) == Counter(
        (doc_id, item_id) for doc_id, (item_id, _) in contaminated.items()
    )
    assert {(203, 40, 1, 1), (204, 40, 1, 0), (None, 41, 1, None)} <= set(actual)
    assert collect_row_counts(
        search.without_leaks(docs, benchmark)
    ) == collect_row_counts(documents(spark, clean_rows))


def test_long_verbatim_span_or_answer_alone_counts_as_leak(spark):
    rng = Random(3)
    words = [f"w{n}" for n in range(355)]
    items = [
        (1, " ".join(words[:47]), " ".join(words[47:55])),
        (2, " ".join(words[55:]), None),
    ]
    spans = [
        (1, 5, 25),
        (1, 47, 8),
        (2, 100, 100),
        *((2, start, 13) for start in range(55, 343, 3)),
    ]
    spans += [(None, 100, 12), (None, 50, 5)]
    excerpts = [" ".join(words[start : start + length]) for _, start, length in spans]
    texts = [
        f"{generate_text(rng, n)} {excerpt} {generate_text(rng, 70)}"
        for n, excerpt in enumerate(excerpts)
    ]
    actual = sorted(
        collect_rows(
            ContaminationSearch().leaks(
                documents(spark, enumerate(texts)),
                create_df(spark, ITEMS_SCHEMA, items),
            )
        )
    )
    assert [row[:2] for row in actual] == [
        (n, item_id) for n, (item_id, _, _) in enumerate(spans) if item_id
    ]
    assert [row[2] for row in actual[:2]] == pytest.approx([25 / 55, 8 / 55], abs=1e-5)


def test_sharded_index_matches_single_index_scores_without_broadcast(
    spark, monkeypatch
):
    rng = Random(4)
    items = [(n, generate_text(rng, 20 + n), generate_text(rng, 10)) for n in range(30)]
    docs = documents(
        spark,
        [
            (n, replace_random_words(rng, f"{question} {answer}", 3))
            for n, question, answer in items
        ]
        * 2,
    )
    benchmark = create_df(spark, ITEMS_SCHEMA, items)
    single_index_leaks = sorted(
        collect_rows(ContaminationSearch().leaks(docs, benchmark))
    )
    monkeypatch.delattr(decontamination, "per_worker")
    sharded_leaks = sorted(
        collect_rows(ContaminationSearch(index_bytes=4000).leaks(docs, benchmark))
    )
    assert len(single_index_leaks) == 60
    assert np.array(sharded_leaks) == pytest.approx(
        np.array(single_index_leaks), abs=1e-6
    )


def test_empty_benchmark_or_corpus_yields_no_leaks(spark):
    items = create_df(spark, ITEMS_SCHEMA, [(1, generate_text(Random(1), 20), "")])
    assert collect_rows(ContaminationSearch().leaks(documents(spark, []), items)) == []
    assert (
        collect_rows(
            ContaminationSearch().leaks(
                documents(spark, make_edge_case_rows()), items.limit(0)
            )
        )
        == []
    )


def test_split_uses_last_sentence_as_answer(spark):
    texts = [(1, "One. Two?\nThree. "), (2, "Only one."), (3, None)]
    items = split_question_answer(
        create_df(spark, {"item_id": "bigint", "text": "string"}, texts)
    )
    assert collect_rows(items) == [
        (1, "One. Two?\n", "Three. "),
        (2, "Only one.", ""),
        (3, "", ""),
    ]


def test_benchmark_leaks_finds_sample_items_without_shuffle(spark, sample_dir):
    docs, items = (
        collect_rows(queries.read_table(spark, sample_dir, name))
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc[0], item[0])
        for doc in docs
        for item in items
        if item[1].casefold() in doc[1].casefold()
    }
    leaks = queries.benchmark_leaks(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(leaks)
    assert set(collect_rows(leaks, "doc_id", "item_id")) == expected
