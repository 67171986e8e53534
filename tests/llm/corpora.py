"""Helpers for building small synthetic test corpora."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """key plan row words lines windows measures places rest size copies copy taken count
    block counted scored node kept clean_text spans score length piece ids toxic n_shingles
    fingerprint component_id n_words vector nearest shard a.b""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


def generate_text(rng: Random, n_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences and paragraphs of synthetic words with a skewed frequency distribution."""
    parts = []
    for _ in range(n_words):
        word_id = int(vocab_size ** rng.random())
        parts.append(
            "".join(
                "ka lo mi ne su ra té po vi du".split()[int(d)] for d in str(word_id)
            )
        )
        parts.append(rng.choices([" ", ". ", ".\n"], [40, 3, 1])[0])
    return "".join(parts[:-1]) + "."


def generate_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, and duplicate ids, texts and rows."""
    rng = Random(7)
    duplicate_text = generate_text(rng, 80)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "a"),
        (4, duplicate_text, "b"),
        (4, duplicate_text, "b"),
        (5, duplicate_text, "c"),
        (6, generate_text(rng, 60), "b"),
        (6, generate_text(rng, 70), "é"),
        (None, generate_text(rng, 90), "a"),
        (None, None, None),
        (-7, "One", "Z"),
        (8, "ONE", "Z"),
        (9, "É é x 😀  \x00 it's\r\n\n  <|endoftext|> é 　 end ", None),
        (2**63 - 1, generate_text(rng, 30_000), "c"),
        (10, "x" * 30_000 + " " + "9" * 3000, "a"),
    ]


def documents(spark: SparkSession, rows, *, clashing: bool = True) -> DataFrame:
    """Build a documents DataFrame, defaulting an omitted source to "web".

    If `clashing` is true, add the unused CONFLICTING_COLUMNS to expose column name collisions.
    """
    df = make_df(spark, [(*row, "web")[:3] for row in rows], SCHEMA).coalesce(3)
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if clashing}
    )
