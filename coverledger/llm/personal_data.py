"""Detect and mask personal data (PII) in text.

For each entity type, a regex finds candidate spans, a validator such as a checksum confirms them,
and context words raise or lower their score. Regexes and validators run on Arrow batches. Context
matching, scoring and masking are column expressions. No shuffle is required.
"""

import ipaddress
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    least,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
)

from coverledger.llm.documents import sanitized_text

# Characters of context on each side of a span, and the score adjustment for a context word match.
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_card(value: str) -> bool:
    return 12 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_iban(value: str) -> bool:
    return 15 <= len(compact := value.replace(" ", "")) <= 34 and passes_mod_97(compact)


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII entity type. Matches are leftmost and non-overlapping.

    Matches that fail ``is_valid`` are dropped. The rest start at the base ``score``, which increases
    if a ``supporting`` word appears in the context and decreases if an ``opposing`` word does.
    ``telltale`` is a prefilter regex that every match must contain; texts without it are skipped.
    """

    kind: str
    pattern: str
    telltale: str
    is_valid: Callable[[str], bool]
    score: float
    supporting: str
    opposing: str


# These recognizers score at least 0.5 regardless of context. The lookbehinds do not affect the
# matches; they stop the regex engine from retrying at every character of a long run.
CORE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+",
        telltale="@",
        is_valid=bool,
        score=0.9,
        supporting="email mail contact courriel correo",
        opposing="git ssh scp",
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        telltale=r"[0-9]\.[0-9]",
        is_valid=_is_ipv4,
        score=0.8,
        supporting="ip address host client login",
        opposing="version release build section",
    ),
    Recognizer(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        telltale="[0-9]",
        is_valid=_is_card,
        score=0.8,
        supporting="card visa mastercard amex credit debit karte carte tarjeta",
        opposing="isbn imei order invoice tracking serial",
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        telltale=r"\+[0-9]",
        is_valid=_is_phone,
        score=0.8,
        supporting="phone tel call mobile fax telefon téléphone teléfono",
        opposing="total balance sum",
    ),
)

# At the default threshold, recognizers with a base score below 0.5 need a supporting context word.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        telltale="[A-Z][0-9]",
        is_valid=_is_iban,
        score=0.8,
        supporting="iban account bank konto compte cuenta",
        opposing="serial tracking",
    ),
    Recognizer(
        kind="ipv6",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        telltale=":[0-9A-Fa-f:]",
        is_valid=_is_ipv6,
        score=0.7,
        supporting="ip ipv6 address host client login",
        opposing="prefix subnet",
    ),
    Recognizer(
        kind="ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        telltale="-[0-9]",
        is_valid=_is_ssn,
        score=0.4,
        supporting="ssn social security taxpayer",
        opposing="order invoice part",
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![\w+]|[0-9)][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        telltale="[0-9][ .-][0-9]",
        is_valid=_is_phone,
        score=0.4,
        supporting="phone tel call mobile cell fax",
        opposing="order invoice part",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start``, ``end`` and ``score`` of each match in ``text``.

    Offsets are 0-based code point indices, and ends are exclusive. Spans are sorted by start, then
    by recognizer order. Spans of different kinds may overlap.

    Each row is scanned independently and in full, in linear time, so null IDs and duplicate rows
    are allowed. Null or empty text has no spans, and empty input produces empty output. Other
    columns pass through, but an existing ``spans`` column is overwritten.
    """

    def score_span(span: Column) -> Column:
        def context_matches(words: str) -> Column:
            return (
                span["context"]
                .rlike(rf"(?iU)\b(?:{'|'.join(words.split())})\b")
                .cast("int")
            )

        score = lit(None)
        for recognizer in recognizers:
            adjustment = CONTEXT_WEIGHT * (
                context_matches(recognizer.supporting)
                - context_matches(recognizer.opposing)
            )
            adjusted_score = F.round(least(recognizer.score + adjustment, lit(1.0)), 6)
            score = when(span["kind"] == recognizer.kind, adjusted_score).otherwise(
                score
            )
        fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        return struct(*fields, score.alias("score"))

    spans = transform(_detect_valid_spans(sanitized_text(), recognizers), score_span)
    return docs.withColumn(
        "spans", F.filter(spans, lambda span: span["score"] >= min_score)
    )


def mask_spans(docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` in ``text`` with placeholders for their kind, such as ``<email>``.

    Overlapping spans are merged into one placeholder that uses the first span's kind.
    """

    @arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return docs.withColumn("text", mask_texts(make_valid_utf8("text"), "spans"))


def _mask_text(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:] if parts else text


def _detect_valid_spans(text: Column, recognizers: Sequence[Recognizer]) -> Column:
    compiled = [
        (r, regex.compile(r.telltale), regex.compile(r.pattern)) for r in recognizers
    ]
    span_type = pa.struct(
        {"kind": "string", "start": "int32", "end": "int32", "context": "string"}
    )

    def find_spans(text: str) -> list[tuple]:
        spans = [
            (recognizer.kind, *match.span(), _get_context(text, *match.span()))
            for recognizer, prefilter, pattern in compiled
            if prefilter.search(text)
            for match in pattern.finditer(text)
            if recognizer.is_valid(match[0])
        ]
        return sorted(spans, key=lambda span: span[1])

    @arrow_udf("array<struct<kind: string, start: int, end: int, context: string>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text.as_py()) for text in texts], pa.list_(span_type)
        )

    # Prefilter in the JVM so that texts that cannot match are not serialized to Python.
    may_match = text.rlike("|".join(recognizer.telltale for recognizer in recognizers))
    return detect_spans(when(may_match, text).otherwise(""))


def _get_context(text: str, start: int, end: int) -> str:
    return f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
