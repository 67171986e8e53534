"""Remove boilerplate lines, identified by the number of distinct sites they appear on.

Distinct sites per line are estimated with a HyperLogLog sketch. Sketches merge during partial
aggregation, so even a line in every document costs only a few kilobytes per task. Exact counts are
computed only for lines whose estimate is too close to the threshold to be reliable. No Python runs
on the executors.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from coverledger.llm.documents import (
    WHITE_SPACE,
    document_key,
    unique_column_name,
    sanitized_text,
)
from coverledger.operators.joins import join_lookup
from coverledger.sources.scratch import materialize

# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_MARGIN = 5


def remove_boilerplate_lines(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 10,
    *,
    spare_copies: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove from ``text`` every line that appears on at least ``min_sites`` distinct sites.

    Lines are split on line feeds and trimmed before comparison. Blank lines are kept. All rows are
    returned with an ``n_removed_lines`` column, which replaces any existing column of that name.

    A document copied across many sites consists entirely of such lines. With ``spare_copies``, a
    document that appears line for line on at least ``min_sites`` sites is left intact, so that later
    deduplication can keep one copy. All other documents are stripped, however little text remains.

    A null site counts as one site. Null text stays null, and text with all lines removed becomes
    empty. Duplicate lines, texts or rows within a site count once. Ids may be null or duplicated,
    texts are never truncated, and empty input gives empty output.
    """
    occurrences = materialize(extract_line_occurrences(docs, site_col))
    boilerplate_lines = find_cross_site_lines(
        occurrences, min_sites, sketch_bits
    ).select("line")
    key_col, positions_col = (
        unique_column_name(docs, name) for name in ("key", "places")
    )
    to_remove = (
        join_lookup(occurrences, boilerplate_lines, ["line"], "left_semi")
        .groupBy(col("key").alias(key_col))
        .agg(collect_set("place").alias(positions_col))
    )
    if spare_copies:
        exempt_keys = _find_cross_site_documents(
            docs, site_col, min_sites, sketch_bits
        ).toDF(key_col)
        to_remove = to_remove.join(exempt_keys, key_col, "left_anti")
    annotated_docs = docs.withColumn(key_col, document_key()).join(
        to_remove, key_col, "left"
    )
    has_boilerplate = col(positions_col).isNotNull()
    output_columns = {
        "text": when(has_boilerplate, _remove_lines_at(col(positions_col))).otherwise(
            col("text").cast("string")
        ),
        "n_removed_lines": when(has_boilerplate, size(positions_col))
        .otherwise(0)
        .cast("bigint"),
    }
    return annotated_docs.withColumns(output_columns).drop(key_col, positions_col)


def extract_line_occurrences(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one row per non-blank line.

    Columns are the document ``key``, the line index ``place``, and the ``site`` and ``line`` hashes.
    """
    lines = posexplode(split(sanitized_text(), "\n")).alias("place", "content")
    trimmed = _trim_whitespace(col("content"))
    return (
        docs.select(document_key().alias("key"), _site_hash(site_col), "text")
        .select("key", "site", lines)
        .filter(trimmed != "")
        .select("key", "place", "site", xxhash64(trimmed).alias("line"))
    )


def find_cross_site_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` sites, with ``n_sites`` and ``is_exact``.

    Sketches have ``2 ** sketch_bits`` registers. With smaller ones, more lines need an exact count.
    """
    margin = _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    candidates = materialize(
        occurrences.groupBy("line")
        .agg(estimate.alias("n_sites"))
        .filter(col("n_sites") >= math.floor(min_sites - margin))
    )
    is_above_margin = col("n_sites") > math.ceil(min_sites + margin)
    exact_counts = (
        join_lookup(
            occurrences, candidates.filter(~is_above_margin), ["line"], "left_semi"
        )
        .groupBy("line")
        .agg(count_distinct("site").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    approx_counts = candidates.filter(is_above_margin).withColumn(
        "is_exact", lit(False)
    )
    return approx_counts.unionByName(exact_counts.withColumn("is_exact", lit(True)))


def _find_cross_site_documents(
    docs: DataFrame, site_col: str, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the ``key`` of each document whose full text appears on at least ``min_sites`` sites.

    Each text is counted as a single line, ignoring blank lines and whitespace around lines.
    """
    lines = array_remove(transform(split(sanitized_text(), "\n"), _trim_whitespace), "")
    doc_hashes = materialize(
        docs.select(
            document_key().alias("key"),
            _site_hash(site_col),
            xxhash64(lines).alias("line"),
        )
    )
    cross_site_hashes = find_cross_site_lines(
        doc_hashes, min_sites, sketch_bits
    ).select("line")
    return (
        join_lookup(doc_hashes, cross_site_hashes, ["line"], "left_semi")
        .select("key")
        .distinct()
    )


def _site_hash(site_col: str) -> Column:
    return xxhash64(isnull(site_col), site_col).alias("site")


def _trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE))


def _remove_lines_at(positions: Column) -> Column:
    """Return the text without the lines at ``positions``, in time linear in its length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining_positions, lambda pos: lines[pos]), "\n")

    # Bind the split result to a lambda argument so the text is split once, not once per line.
    return transform(array(split(sanitized_text(), "\n")), join_remaining_lines)[0]
