"""Test the clause grammar and toxicity model training. All abusive text is synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coverledger.llm.clause_grammar import TRANSDUCERS, ClauseGrammar, Symbol
from coverledger.llm.toxicity import ToxicityModel
from tests.llm.corpora import generate_edge_case_rows, documents, generate_text
from tests.support import make_df, sort_rows, rows_of

GRAMMAR = ClauseGrammar()


def score_texts(spark, model, texts):
    scored_df = model.score(documents(spark, enumerate(texts)))
    return [score for _, score in rows_of(scored_df.select("doc_id", "score"))]


@given(st.lists(st.sampled_from([symbol for symbol in Symbol if symbol <= Symbol.END])))
def test_composed_transducer_matches_sequential_application(symbols):
    symbols = [*symbols, Symbol.END]
    tape, weights = symbols, np.ones(len(symbols))
    for transducer in TRANSDUCERS:
        state, output_tape = transducer.start, []
        for position, symbol in enumerate(tape):
            state, output, weight = transducer.arc(state, symbol)
            output_tape.append(output)
            weights[position] *= weight
        assert state == transducer.start
        tape = output_tape
    toxic_mask = np.isin(tape, [Symbol.ABUSE, Symbol.THREAT])
    assert GRAMMAR.weigh(np.array(symbols)) == pytest.approx(weights * toxic_mask)


def test_score_depends_on_clause_context_not_keywords(spark):
    is_toxic = {
        "You are an idiot.": True,
        "You're TRASH!": True,
        "Please take out the trash.": False,
        "Thank you. The trash is outside.": False,
        "You are not an idiot.": False,
        "I don’t think you are an idiot": False,
        "That is not true, you idiot.": True,
        "I will not\nyou idiot": True,
        "He said you are an idiot.": False,
        'The note read "you are an idiot." It was rude.': False,
        'She said "stop." You are an idiot.': True,
        "I will hurt you.": True,
        "I am not going to hurt you.": False,
        "Did the fall hurt you?": False,
        "I will kill the process.": False,
        "Go kill yourself": True,
        "Je vais te tuer.": True,
        "Ich werde dich nicht töten.": False,
    }
    scores = score_texts(spark, ToxicityModel(), is_toxic)
    assert {text: score >= 0.7 for text, score in zip(is_toxic, scores)} == is_toxic


def test_score_is_independent_of_document_length(spark):
    filler = generate_text(Random(0), 400)
    texts = [
        "You idiot.",
        filler * 500 + " You idiot.",
        f"{filler} The trash. " * 50,
        "The trash.",
    ]
    short_toxic, long_toxic, long_benign, short_benign = score_texts(
        spark, ToxicityModel(), texts
    )
    assert short_toxic == long_toxic > 0.7 > long_benign == short_benign


def test_fit_learns_insults_and_stems_without_overfitting_to_near_duplicates(spark):
    rng = Random(1)
    insults = [
        "grobnak",
        "zulft",
        *(f"wrixel{suffix}" for suffix in "a en os ung ik ub".split()),
    ]

    def make_text(*injected_words):
        words = generate_text(rng, 60).split(" ")
        for word in injected_words:
            words.insert(rng.randrange(len(words)), word)
        return " ".join(words)

    rows = [
        (n, make_text(*rng.choices(insults, k=3 * (n % 5 == 0)))) for n in range(400)
    ]
    duplicate_text = make_text(*insults, *insults, "teapot")
    rows += [(1000 + 5 * n, f"{duplicate_text} {n}") for n in range(12)]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (None, 1),
        (1, None),
        (5, 1),
        (7777, 1),
    ]
    model = ToxicityModel().fit(
        documents(spark, rows), make_df(spark, labels, "doc_id long, toxic int")
    )

    toxic_texts = [
        make_text("Grobnak", "zulft"),
        make_text("wrixelissimo", "wrixelheit"),
    ]
    scores = score_texts(
        spark,
        model,
        [
            *toxic_texts,
            make_text("teapot", "teapot"),
            *(make_text() for _ in range(50)),
        ],
    )
    assert min(scores[:2]) >= 0.7 > max(scores[2:])


@pytest.mark.parametrize("rows", [[], generate_edge_case_rows()])
def test_fit_without_labels_is_noop_and_edge_cases_get_min_score(spark, rows):
    docs_df = documents(spark, rows)
    model = ToxicityModel().fit(docs_df, make_df(spark, [], "doc_id long, toxic int"))
    assert model == ToxicityModel()
    min_score = pytest.approx(1 / (1 + np.exp(4)))
    doc_ids = sort_rows((row[0],) for row in rows)
    assert rows_of(model.score(docs_df)) == [
        (doc_id, 0, 0.0, min_score) for (doc_id,) in doc_ids
    ]
