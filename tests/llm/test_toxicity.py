"""All toxic sentences in this module are synthetic test data."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skyvigil.llm import queries
from skyvigil.llm.fuzzy_lexicon import NO_MATCH, FuzzyLexicon
from skyvigil.llm.toxicity import ToxicityModel
from skyvigil.llm.words import TokenizedTexts
from tests.llm.support import documents, levenshtein, make_edge_case_rows, generate_text
from tests.support import collect_row_counts, create_df, collect_rows

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


def score_texts(spark, model: ToxicityModel, texts: list[str]) -> list[float]:
    return [
        score
        for _, score in sorted(
            collect_rows(model.scores(documents(spark, enumerate(texts))))
        )
    ]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abéz", min_size=1, max_size=8), max_size=20),
)
def test_fuzzy_lexicon_matches_closest_term_within_max_edit_distance(terms, words):
    matches = FuzzyLexicon(list(terms), list(terms.values())).match(
        TokenizedTexts(words), np.arange(len(words))
    )
    for word, term, edits in zip(words, *matches):
        distances = (
            (levenshtein(word, term), n, max_edits)
            for n, (term, max_edits) in enumerate(terms.items())
        )
        candidates = [
            (distance, n)
            for distance, n, max_edits in distances
            if distance <= max_edits
        ]
        assert (edits, term) == min(candidates, default=(0, NO_MATCH))


def test_flags_abuse_including_misspellings_but_not_quotations(spark):
    abusive = [
        "You are an idiot.",
        "you id1ot",
        "Shut up, MORRON",
        'A 5" nail, you idiot',
        '"Hi"\nwhat a loser "x"',
    ]
    benign = [
        'He wrote "you are an idiot" there.',
        "She called him a moron.",
        "You are not an idiot.",
        "Nice scarf",
    ]
    scores = score_texts(spark, ToxicityModel(), abusive + benign)
    assert [score >= 0.3 for score in scores] == [True] * len(abusive) + [False] * len(
        benign
    )


def test_fit_learns_new_terms_and_benign_fuzzy_matches(spark):
    rng = Random(1)
    injected_words = {0: "grobnik", 1: "closer", 2: "bastard"}
    rows = [
        (
            n,
            f"{generate_text(rng, 20)} {injected_words.get(n % 6, '')} {generate_text(rng, 20)}",
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    model = ToxicityModel.fit(
        documents(spark, rows + make_edge_case_rows()),
        create_df(spark, LABELS_SCHEMA, labels),
    )
    texts = [
        f"{generate_text(rng, 30)} {word}"
        for word in ("grobnik", "gr0bnik", "closer", "bastard", "")
    ]
    assert [score >= 0.3 for score in score_texts(spark, model, texts)] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_edge_case_rows_get_minimum_score_and_long_texts_are_not_truncated(spark):
    model = ToxicityModel()
    abusive_row = (1, "fine " * 50_000 + "you idiot")
    docs = documents(spark, [*make_edge_case_rows(), abusive_row, abusive_row])
    assert (
        len(
            {score for doc_id, score in collect_rows(model.scores(docs)) if doc_id != 1}
        )
        == 1
    )
    assert collect_row_counts(model.without_toxic(docs, 0.3)) == collect_row_counts(
        documents(spark, make_edge_case_rows())
    )


def test_fit_falls_back_to_default_model_without_both_classes(spark):
    empty_docs = documents(spark, [])
    labels = create_df(spark, LABELS_SCHEMA, [(1, 0)])
    assert ToxicityModel.fit(empty_docs, labels) == ToxicityModel.fit(
        documents(spark, [(1, "a")]), labels
    )
    assert collect_rows(ToxicityModel().scores(empty_docs)) == []


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    scores = queries.toxicity_scores(spark, large_dir).filter("held_out")
    confusion = collect_row_counts(
        scores.join(queries.read_table(spark, large_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion[1, 1] >= 0.9 * (
        confusion[1, 1] + max(confusion[1, 0], confusion[0, 1])
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels, docs = (
        queries.read_table(spark, sample_dir, name) for name in ("labels", "documents")
    )
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(queries.held_out().cast("int"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.train_toxicity_model(
        spark, docs, str(tmp_path)
    ) == queries.train_toxicity_model(spark, docs, sample_dir)
