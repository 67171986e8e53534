"""Quality filters that remove non-prose lines, then assess each document by how much was removed.

All rules are row-level column expressions, so no shuffle or Python UDF is required.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from coverledger.llm.documents import (
    WORD,
    unique_column_name,
    sanitized_text,
    word_count,
)

# Terminal punctuation before whitespace or end of line, a non-Latin terminator, or a trailing colon.
SENTENCE_END = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？؟।]|:\s*$"""
# Punctuation repeated for emphasis or decoration.
REPEATED_PUNCTUATION = r"[!?#*$%&<>=~^]{2,}"
# Separators between menu or breadcrumb items.
SEPARATOR = r" [|>»›·•/](?: |$)"
# Navigation link text that makes up an entire line.
NAVIGATION = (
    r"(?i)^\W*(?:skip to (?:main )?content|back to top|read more|continue reading|click here"
    r"|sign (?:in|up)|log (?:in|out)|(?:next|previous) (?:page|post)|share this(?: \w+)?)\W*$"
)
# Common phrases in legal notices, consent banners and placeholder text.
BOILERPLATE = (
    r"(?i)all rights reserved|©|copyright \(?c?\)? ?[0-9]{4}|(?:licensed|released) under"
    r"|terms of (?:use|service)|(?:privacy|cookie) policy|uses? (?:of )?cookies"
    r"|enable javascript|javascript is (?:disabled|required)|subscribe to our|lorem ipsum"
    r"|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
)
SYMBOL = r"[#*$%&|<>]"

_WINDOW_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Percentages are integers so that comparisons are exact.

    A document is rejected if it has fewer than ``min_words`` words, if more than
    ``max_repeated_percent`` of its words are in repeated trigrams, or if its removed lines account
    for more than ``max_lost_percent`` of its characters.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_percent: int = 30
    words_per_mark: int = 4
    longest_notice: int = 200

    def failed_rule(self, line: Column) -> Column:
        """Return the name of the first rule the line fails, or null. Lines without words pass.

        - ``navigation``: link text, or a menu with two or more separators and at least one per
          ``words_per_mark`` words
        - ``boilerplate``: a boilerplate phrase in a line of at most ``longest_notice`` characters
        - ``punctuation``: no sentence terminator, or at least one run of repeated punctuation per
          ``words_per_mark`` words
        """

        def has_high_density(pattern: str, min_count: int) -> Column:
            n_matches = regexp_count(line, lit(pattern))
            return (n_matches >= min_count) & (
                n_matches * self.words_per_mark >= word_count(line)
            )

        is_short = length(line) <= self.longest_notice
        has_sentence = line.endswith(".") | line.rlike(SENTENCE_END)
        return (
            when(~line.rlike(WORD), lit(None))
            .when(
                is_short & line.rlike(NAVIGATION) | has_high_density(SEPARATOR, 2),
                "navigation",
            )
            .when(is_short & line.rlike(BOILERPLATE), "boilerplate")
            .when(
                ~has_sentence | has_high_density(REPEATED_PUNCTUATION, 1), "punctuation"
            )
        )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, the cleaned text and a pass/fail flag to each document.

    Computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    that contain a word and duplicate an earlier line), ``n_repeat_words`` (words in a trigram that
    occurs more than once) and ``base_failed`` (too short or too repetitive). Computed from the line
    rules: ``failed_rules`` (one per removed line), ``clean_text`` and ``lost_chars``. ``kept`` is
    true if the document passes all checks.

    Each row is evaluated independently and in full, so IDs, duplicates and table size do not affect
    the result. Null text is treated as empty and rejected. Existing columns with the same names are
    overwritten.
    """
    text = sanitized_text()
    temp_names = [
        unique_column_name(docs, name)
        for name in "words lines hashes windows measures".split()
    ]
    words, lines, hashes, windows, metrics = map(col, temp_names)

    def evaluate_line(line: Column) -> Column:
        return struct(line.alias("text"), rules.failed_rule(line).alias("failed"))

    lines_with_words = F.filter(lines["text"], lambda line: line.rlike(WORD))
    metric_exprs = {
        "n_words": size(words).cast("bigint"),
        "word_chars": length(concat_ws("", words)).cast("bigint"),
        "n_symbols": regexp_count(text, lit(SYMBOL)).cast("bigint"),
        "n_dup_lines": (
            size(lines_with_words) - size(array_distinct(lines_with_words))
        ).cast("bigint"),
        "n_repeat_words": _count_repeated_words(windows),
        "failed_rules": array_compact(lines["failed"]),
        "clean_text": array_join(
            F.filter(lines, lambda x: x["failed"].isNull())["text"], "\n"
        ),
    }
    # Exploding a single struct acts as an optimizer barrier. Without it, Spark would inline these
    # expressions into a downstream filter and re-split the text for every word.
    metrics_struct = explode(
        array(struct(*[v.alias(name) for name, v in metric_exprs.items()]))
    )
    temp_exprs = [
        regexp_extract_all(text, lit(WORD), 0),
        transform(split(text, "\n"), evaluate_line),
        _window_hashes(words),
        _candidate_duplicate_windows(words, hashes),
        metrics_struct,
    ]
    for name, expr in zip(temp_names, temp_exprs):
        docs = docs.withColumn(name, expr)

    too_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeated_percent * metrics.n_words
    )
    base_failed = (metrics.n_words < rules.min_words) | too_repetitive
    n_chars = length(text).cast("bigint")
    lost_chars = n_chars - length(metrics.clean_text)
    result_cols = {
        "lost_chars": lost_chars,
        "base_failed": base_failed,
        "kept": ~base_failed & (100 * lost_chars <= rules.max_lost_percent * n_chars),
    }
    return docs.withColumns(
        {name: metrics[name] for name in metric_exprs} | result_cols
    ).drop(*temp_names)


def _window_at(words: Column, position: Column) -> list[Column]:
    return [
        get(words, position + offset if offset else position)
        for offset in range(_WINDOW_SIZE)
    ]


def _window_hashes(words: Column) -> Column:
    """Return a sorted array with each window's 32-bit hash and position packed into a long.

    The values are packed because primitive arrays are the fastest to sort.
    """

    def hash_window(position: Column) -> Column:
        return shiftleft(xxhash64(*_window_at(words, position)), 32).bitwiseOR(position)

    last_start = size(words) - _WINDOW_SIZE
    return when(
        last_start > 0, sort_array(transform(sequence(lit(0), last_start), hash_window))
    )


def _candidate_duplicate_windows(words: Column, hashes: Column) -> Column:
    """Return the words and position of windows that share a hash, sorted so duplicates are adjacent."""

    def hash_equals_previous(index: Column, previous_index: Column) -> Column:
        return (
            shiftright(get(hashes, index).bitwiseXOR(get(hashes, previous_index)), 32)
            == 0
        )

    def to_window_struct(position: Column) -> Column:
        fields = [*_window_at(words, position), position]
        return struct(*[field.alias(str(n)) for n, field in enumerate(fields)])

    repeat_indices = F.filter(
        sequence(lit(1), array_size(hashes) - 1), hash_equals_previous
    )
    candidate_indices = array_distinct(
        flatten(transform(repeat_indices, lambda i: array(i - 1, i)))
    )
    positions = transform(
        candidate_indices, lambda i: get(hashes, i).bitwiseAND(2**31 - 1).cast("int")
    )
    return sort_array(transform(positions, to_window_struct))


def _count_repeated_words(windows: Column) -> Column:
    def has_duplicate(window: Column, index: Column) -> Column:
        def equals(other: Column) -> Column:
            return reduce(
                and_,
                [
                    window[str(n)] == other[str(n)]
                    for n in reversed(range(_WINDOW_SIZE))
                ],
            )

        return equals(get(windows, index - 1)) | equals(get(windows, index + 1))

    starts = F.filter(windows, has_duplicate)[str(_WINDOW_SIZE)]
    covered_positions = flatten(
        transform(starts, lambda start: sequence(start, start + _WINDOW_SIZE - 1))
    )
    return coalesce(array_size(array_distinct(covered_positions)), lit(0)).cast(
        "bigint"
    )
