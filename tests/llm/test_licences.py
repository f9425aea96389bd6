import re
import textwrap
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from skyvigil.llm import queries
from skyvigil.llm.licence_templates import standard_templates
from skyvigil.llm.licences import scan_licences
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import collect_row_counts, executed_plans, collect_rows


def dice(*texts: str) -> float:
    a, b = (set(pairwise(re.findall("[a-z0-9]+", text.lower()))) for text in texts)
    return 2 * len(a & b) / (len(a) + len(b))


def brute_force_main_licence(
    sentence: str, templates: list[tuple[str, str]], threshold: float
) -> tuple:
    """Return the main licence and its Dice score by brute force, for a sentence without repeated words.

    Scores the whole sentence and every word span that ends with a template's last bigram.
    """
    words, best_by_span = sentence.split(), {}
    for name, template_text in templates:
        template_words = template_text.split()
        stops = [
            stop
            for stop in range(2, len(words) + 1)
            if words[stop - 2 : stop] == template_words[-2:]
        ]
        for start, stop in [
            (0, len(words)),
            *((start, stop) for stop in stops for start in range(stop - 1)),
        ]:
            span = words[start:stop]
            match = (
                -dice(" ".join(span), template_text),
                name,
                len(set(pairwise(span)) & set(pairwise(template_words))),
            )
            best_by_span[start, stop] = min(
                match, best_by_span.get((start, stop), match)
            )
    ranked = sorted(
        (neg_dice * overlap, b - a, a, name, neg_dice, overlap)
        for (a, b), (neg_dice, name, overlap) in best_by_span.items()
    )
    unmatched_positions = set(range(len(words)))
    selected = []
    for _, size, start, name, neg_dice, overlap in ranked:
        if -neg_dice >= threshold and unmatched_positions >= (
            positions := set(range(start, start + size))
        ):
            unmatched_positions -= positions
            selected.append((-overlap, neg_dice, name, -neg_dice))
    return min(selected)[2:] if selected else (None, None)


def test_detects_adjacent_licences_and_inline_notices(spark):
    full_texts = dict(
        sorted(standard_templates(), key=lambda template: len(template[1]))
    )
    pairs = [
        ("MIT", "BSD-3-Clause"),
        ("MIT", "ISC"),
        ("MIT", "Apache-2.0"),
        ("BSD-2-Clause", "BSD-3-Clause"),
    ]
    cases = {f"{full_texts[a]}\n\n{full_texts[b]}": sorted((a, b)) for a, b in pairs}
    # The truncated licences and the notices are synthetic test data.
    cases |= {
        f"{full_texts['MIT'][:-40]}\n{full_texts['Zlib'][:-40]}": ["MIT", "Zlib"],
        "Copyright 2020 Acme Inc, licensed under the MIT License": ["MIT"],
        f"{generate_text(Random(1), 50)} licensed under\nthe ISC License {generate_text(Random(2), 50)}": [
            "ISC"
        ],
        "This project is licensed under the rules that our lawyers will send on request": [],
    }
    actual = sorted(
        collect_rows(
            scan_licences(documents(spark, enumerate(cases))), "doc_id", "licences"
        )
    )
    assert actual == list(enumerate(cases.values()))


def test_detects_every_template_in_embedded_block_comment(spark):
    templates = standard_templates()
    comments = [
        textwrap.indent(textwrap.fill(text, 120), " * ") for _, text in templates
    ]
    rows = [
        (n, f"{generate_text(Random(n), 30)}\n/*\n{comment}\n */\nint main();")
        for n, comment in enumerate(comments)
    ]
    actual = sorted(
        collect_rows(scan_licences(documents(spark, rows)), "doc_id", "licences")
    )
    assert actual == [(n, [licence]) for n, (licence, _) in enumerate(templates)]


@pytest.mark.parametrize("threshold", [0.7, 0.9])
def test_size_pruning_keeps_all_templates_that_meet_threshold(spark, threshold):
    rng = Random(1)
    words = [f"w{n}" for n in range(120)]
    templates = [
        (f"L{size:03d}", " ".join(words[size // 4 : size // 4 + size]))
        for size in range(3, 90, 11)
    ]
    texts = [
        " ".join(words[start : start + rng.randint(2, 100)])
        for start in rng.choices(range(20), k=300)
    ]
    expected = [
        (n, *brute_force_main_licence(text, templates, threshold))
        for n, text in enumerate(texts)
    ]
    actual_df = scan_licences(documents(spark, enumerate(texts)), templates, threshold)
    assert sorted(collect_rows(actual_df, "doc_id", "licence", "dice")) == expected


def test_handles_multiple_notices_near_misses_and_edge_case_rows(spark):
    two_notices = "All rights reserved.\nRELEASED UNDER THE MIT LICENSE!"
    licensed_rows = [
        (1, two_notices),
        (1, two_notices),
        (None, generate_text(Random(1), 30_000) + ". Licensed under CC BY-NC 4.0."),
    ]
    unlicensed_rows = [
        *make_edge_case_rows(),
        (2, "He was released under the supervision of a court."),
        (3, "The MIT campus"),
    ]
    actual = collect_rows(
        scan_licences(documents(spark, licensed_rows + unlicensed_rows))
    )
    assert Counter(
        (doc_id, main_licence, tuple(licences))
        for doc_id, main_licence, _, licences in actual
    ) == Counter(
        [(1, "MIT", ("All-Rights-Reserved", "MIT"))] * 2
        + [(None, "CC-BY-NC-4.0", ("CC-BY-NC-4.0",))]
        + [(doc_id, None, ()) for doc_id, _ in unlicensed_rows]
    )
    assert collect_rows(scan_licences(documents(spark, []))) == []


def test_query_detects_sample_notices_without_python_udfs(spark, sample_dir):
    licence_by_marker = {
        "MIT License": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    licence_by_marker["All rights"] = "All-Rights-Reserved"
    docs = collect_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            i,
            next(
                (name for marker, name in licence_by_marker.items() if marker in text),
                None,
            ),
        )
        for i, text in docs
    ]
    with executed_plans(spark) as plans:
        assert collect_row_counts(
            queries.document_licences(spark, sample_dir), "doc_id", "licence"
        ) == Counter(expected)
    assert not re.search("Python|Pandas|InArrow|ExistingRDD", "".join(plans))
