"""Test quality metrics against a Python reference, and line rules on hand-written texts."""

from collections import Counter
from random import Random

import pytest

from coverledger.llm.quality import assess_quality
from tests.llm.corpora import generate_edge_case_rows, documents, words_of
from tests.support import executed_plan, sort_rows, rows_of

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def make_sentence(n_words, start=0):
    return " ".join(f"w{i:03d}" for i in range(start, start + n_words)) + "."


def test_metrics_match_python_reference(spark):
    rng, fragments = Random(0), [
        *"aAbé😀#|&",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "a b ",
    ]
    rows = generate_edge_case_rows() + [(99, "same old line\n" * 20_000)]
    rows += [(100 + n, "".join(rng.choices(fragments, k=n))) for n in range(400)]
    result_df = assess_quality(documents(spark, rows)).select("doc_id", *METRIC_COLUMNS)
    assert rows_of(result_df) == sort_rows(
        (row[0], *reference_metrics(row[1])) for row in rows
    )


def test_line_rules_flag_and_remove_matching_lines(spark):
    rule_by_line = {
        "It rained all day.": None,
        'She asked: "Why?"\r': None,
        "A full sentence. And one that breaks": None,
        "The following holds:": None,
        "今天下雨了。": None,
        "If a > b, then b < a in every ordered field.": None,
        "   ": None,
        "Home | About us | Contact.": "navigation",
        "Shop » Garden » Tools": "navigation",
        "Read more...": "navigation",
        "© 2024 Example Ltd. All rights reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        make_sentence(60) + " The court then read the privacy policy.": None,
        "cheap flights cheap hotels": "punctuation",
        "BUY!! NOW!! GREAT!! DEALS.": "punctuation",
    }
    result_df = assess_quality(documents(spark, enumerate(rule_by_line)))
    assert rows_of(result_df.select("text", "failed_rules", "clean_text")) == sort_rows(
        (line, [rule] if rule else [], "" if rule else line)
        for line, rule in rule_by_line.items()
    )


def test_quality_filter_threshold_boundaries(spark):
    body = make_sentence(70)
    assert len(body) == 350
    expected_kept = {
        make_sentence(49): False,
        make_sentence(50): True,
        f"{make_sentence(15)} {make_sentence(30, 100)} {make_sentence(15)}": True,
        f"{make_sentence(15)} {make_sentence(29, 100)} {make_sentence(15)}": False,
        f"{body}\n{'x' * 149}": True,
        f"{body}\n{'x' * 150}": False,
        None: False,
    }
    result_df = assess_quality(documents(spark, enumerate(expected_kept)))
    assert dict(rows_of(result_df.select("text", "kept"))) == expected_kept
    assert (body,) in rows_of(
        result_df.filter("kept AND lost_chars = 150").select("clean_text")
    )


@pytest.mark.parametrize("rows", [[], generate_edge_case_rows()])
def test_preserves_extra_columns_without_python_udf_or_shuffle(spark, rows):
    filtered_df = assess_quality(documents(spark, rows)).filter("kept")
    assert set(rows_of(filtered_df.select("words", "measures", "`a.b`"))) <= {
        ("mine",) * 3
    }
    plan = executed_plan(filtered_df)
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
