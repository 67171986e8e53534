"""Parse many CSV files at once, each with its own header.

The input is a DataFrame of lines: ``file_name``, ``line_no`` and ``line_text``. The first line of
each file is its header, and each record is a single line. Headers are joined to the lines, so a
large file is distributed across many tasks and thousands of small files need no per-file loop.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from coverledger.concurrency import repartition_if_small
from coverledger.functions.csv_text import (
    closes_quote,
    is_blank_line,
    opens_quote,
    split_fields,
    stays_quoted,
    strip_bom,
    strip_trailing_cr,
)
from coverledger.functions.text import null_if_empty, safe_name
from coverledger.operators.joins import join_lookup
from coverledger.operators.ordering import (
    ForwardFill,
    PreviousNonNull,
    RowOrder,
    RunningSum,
)
from coverledger.sources.scratch import materialize

LINE_KEY = ["file_name", "line_no"]

Parsers = Mapping[str, Callable[[Column], Column]]


def merge_multiline_records(
    lines: DataFrame, has_open_quote: bool | None = None
) -> DataFrame:
    """Merge the lines spanned by a quoted value into one row with the first line's number.

    A trailing carriage return is stripped. A line whose quote is never properly closed is left
    unmerged, so it is later rejected on its own without affecting the following lines.

    Pass ``has_open_quote`` to save a scan if it is known whether any line ends inside a quoted value.
    """
    text = col("line_text")
    # Only a line that cannot be entirely inside a quoted value can open or close one.
    boundary_lines = lines.filter(text.contains('"') & ~stays_quoted(text)).select(
        *LINE_KEY, opens_quote(text).alias("opens"), closes_quote(text).alias("closes")
    )
    if has_open_quote is None:
        has_open_quote = not boundary_lines.filter("opens").isEmpty()
    if has_open_quote:
        tagged = join_lookup(
            lines,
            materialize(_find_multiline_spans(materialize(boundary_lines))),
            LINE_KEY,
        )
        parts = sort_array(collect_list(struct("line_no", text)))["line_text"]
        other_columns = lines.drop("line_no", "line_text").columns
        merged = (
            tagged.filter(col("first_line").isNotNull())
            .groupBy(*other_columns, "first_line")
            .agg(array_join(parts, "\n").alias("line_text"))
            .withColumnRenamed("first_line", "line_no")
        )
        single_lines = tagged.filter(isnull("first_line")).drop("first_line")
        lines = materialize(single_lines.unionByName(merged))
    return lines.withColumn("line_text", strip_trailing_cr(text))


def _find_multiline_spans(boundary_lines: DataFrame) -> DataFrame:
    """Return each line of a multiline record, with that record's ``first_line``.

    Some lines, such as a lone quote, could either open or close a value. In a chain of boundary
    lines that could each close the previous one, every second line is treated as closing.
    """
    order = RowOrder(boundary_lines, "line_no", "file_name")
    aggregates = {
        "edge_no": RunningSum(lit(1)),
        "before": PreviousNonNull(struct("line_no", "opens")),
    }
    could_close = (col("closes") & col("before.opens")).eqNullSafe(True)
    # When all fields are quoted, nearly every line is a boundary line, but few are part of a chain.
    in_chain = col("opens") | could_close
    boundary_lines = materialize(
        order.scan(boundary_lines, aggregates, per_group=True).filter(in_chain)
    )
    chain_start = ForwardFill(when(~could_close, col("edge_no")))
    first_line = col("before.line_no")
    return (
        order.scan(boundary_lines, {"chain_start": chain_start}, per_group=True)
        .filter((col("edge_no") - col("chain_start")) % 2 == 1)
        .select("file_name", first_line, explode(sequence(first_line, "line_no")))
        .toDF("file_name", "first_line", "line_no")
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line_no``, ``header`` (null if badly quoted) and ``has_rows``."""
    last_non_blank = F.max(when(~is_blank_line("line_text"), col("line_no"))).alias(
        "last_filled"
    )
    return (
        lines.groupBy("file_name")
        .agg(F.min(struct("line_no", "line_text")).alias("first"), last_non_blank)
        .select(
            "file_name",
            col("first.line_no").alias("header_line_no"),
            split_fields(strip_bom("first.line_text")).alias("header"),
            (col("last_filled") > col("first.line_no"))
            .eqNullSafe(True)
            .alias("has_rows"),
        )
    )


def parse_records(lines: DataFrame, file_headers: DataFrame | None = None) -> DataFrame:
    """Parse the lines after each header, skipping those whose fields are all empty.

    Adds the columns of ``file_headers``, ``fields`` and ``well_formed``, which is true if the line
    has valid quoting and as many fields as its header. It is false for files not in ``file_headers``.
    """
    parsed = _split_fields(
        lines, parse_headers(lines) if file_headers is None else file_headers
    )
    return parsed.filter(~_is_header() & ~is_blank_line("line_text"))


def validate_lines(
    lines: DataFrame,
    schema: StructType,
    parsers: Parsers,
    header_scan_lines: DataFrame | None = None,
) -> DataFrame:
    """Validate every line, adding its ``outcome``, ``reject_reason`` and the schema's columns.

    Columns are matched by name, and extra columns are ignored. Each field is parsed by its entry in
    ``parsers``, or cast if it has none. Strings are unchanged, and empty fields become null. The
    outcome is one of:

    - ``loaded``: the only lines whose schema columns are populated
    - ``rejected``: a line with reason ``malformed`` or ``bad_value``, or the first line of a file
      rejected with reason ``header`` or ``no_rows``. Only these keep their ``line_text``
    - ``in_refused_file``, ``header`` or ``blank``

    Pass ``header_scan_lines`` to avoid a full scan for the headers. It can be any subset of
    ``lines`` that includes each file's first line and last non-blank line.
    """
    # Resolve each column's index once per file, and its raw text and parsed value once per line.
    # Repeating them in every check makes Spark's generated code too large for the JVM to compile.
    indexes = {}
    raw_values = {}
    parsed_values = {}
    parse_failures = []
    for i, field in enumerate(schema):
        index_col, raw_col, value_col = f"_place{i}", f"_text{i}", f"_value{i}"
        indexes[index_col] = _header_index(field.name)
        raw_values[raw_col] = null_if_empty(get("fields", col(index_col)))
        parser = parsers.get(field.name)
        parsed_values[value_col] = (
            parser(col(raw_col)) if parser else col(raw_col).try_cast(field.dataType)
        )
        if parser or field.dataType != StringType():
            parse_failures.append(isnotnull(raw_col) & isnull(value_col))
    has_bad_value = reduce(or_, parse_failures, lit(False))
    has_columns = array_size(array_except(lit(schema.names), "header")).eqNullSafe(0)
    file_error = when(~has_columns, "header").when(~col("has_rows"), "no_rows")
    headers = parse_headers(lines if header_scan_lines is None else header_scan_lines)
    # Materialize so Spark knows the size and can broadcast a small table without shuffling the lines.
    file_headers = materialize(headers.withColumns({"refusal": file_error, **indexes}))

    is_valid = col("well_formed") & is_valid_utf8("line_text")
    initial_outcome = (
        when(_is_header(), "header")
        .when(is_blank_line("line_text"), "blank")
        .when(col("refusal").isNotNull(), "in_refused_file")
        .otherwise("loaded")
    )
    outcome = col("outcome")
    line_error = when(~is_valid, "malformed").when(has_bad_value, "bad_value")
    reject_reason = when(outcome == "header", col("refusal")).when(
        outcome == "loaded", line_error
    )
    is_rejected = col("reject_reason").isNotNull()
    loaded_values = [
        when(outcome == "loaded", col(value_col)) for value_col in parsed_values
    ]
    return (
        _split_fields(lines, file_headers)
        .withColumns(raw_values)
        .withColumns(parsed_values)
        .withColumn("outcome", initial_outcome)
        .withColumn("reject_reason", reject_reason)
        .withColumn("outcome", when(is_rejected, "rejected").otherwise(outcome))
        .withColumn("line_text", when(is_rejected, make_valid_utf8("line_text")))
        .select(
            *lines.columns,
            "outcome",
            "reject_reason",
            *[value.alias(name) for name, value in zip(schema.names, loaded_values)],
        )
    )


def _split_fields(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    field_count_matches = array_size("fields") == array_size("header")
    # Spark inlines a plain expression into every filter on its result. It cannot inline a
    # generator, so explode ensures that each line is split only once.
    fields = explode(array(split_fields("line_text")))
    return (
        join_lookup(repartition_if_small(lines), file_headers, ["file_name"])
        .withColumn("fields", fields)
        .withColumn("well_formed", coalesce(field_count_matches, lit(False)))
    )


def _is_header() -> Column:
    # Null-safe equality preserves the outer join, so only the headers side can be broadcast.
    return col("line_no").eqNullSafe(col("header_line_no"))


def get_field_by_name(name: str) -> Column:
    """Return the field under the first header that exactly matches ``name``, or null if none does."""
    return get("fields", _header_index(name))


def _header_index(name: str) -> Column:
    return array_position("header", name).cast("int") - 1


def explode_cells(records: DataFrame) -> DataFrame:
    """Explode well-formed records into one row per field, with 1-based ``column_no`` and ``value``."""
    well_formed = records.filter("well_formed")
    return _explode_with_column_no(
        well_formed, ["file_name", "line_no"], "fields", "value"
    )


def explode_header_columns(file_headers: DataFrame) -> DataFrame:
    """Return one row per header field: ``column_no``, ``raw_name``, ``clean_name`` and ``collides``.

    ``collides`` is true if another column in the same file has the same clean name, ignoring case.
    """
    name_count = count("*").over(Window.partitionBy("file_name", lower("clean_name")))
    return (
        _explode_with_column_no(file_headers, ["file_name"], "header", "raw_name")
        .withColumn("clean_name", safe_name("raw_name"))
        .withColumn("collides", name_count > 1)
    )


def _explode_with_column_no(
    df: DataFrame, keep_cols: list[str], array_col: str, item_col: str
) -> DataFrame:
    exploded = df.select(*keep_cols, posexplode(array_col).alias("column_no", item_col))
    return exploded.withColumn("column_no", col("column_no").cast("bigint") + 1)
