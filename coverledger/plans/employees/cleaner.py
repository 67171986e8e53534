"""Transformations that turn raw employee rows into cleaned rows and validation errors.

``file_pos`` orders the employee file but has gaps. ``row_id`` is a contiguous, zero-based index.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from coverledger.concurrency import run_concurrently
from coverledger.functions.dates import parse_timestamp
from coverledger.functions.identifiers import EMAIL_PATTERN, is_valid_email
from coverledger.functions.text import null_if_in
from coverledger.operators.enrichment import Enricher
from coverledger.operators.ordering import ForwardFill, RowOrder, RunningSum
from coverledger.operators.validation import Check, error_count, find_failed_checks
from coverledger.operators.versions import deduplicate_with_counts
from coverledger.plans.domain import build_replay_enricher, with_inferred_ein
from coverledger.schemas import EMPLOYEE_SCHEMA
from coverledger.sources.reports import Report
from coverledger.sources.scratch import materialize
from coverledger.sources.tables import read_table

CLEAN_TABLE = "clean_data"
ERROR_REPORT = Report("validation_errors")


class Backfill(Enum):
    """Which later rows can backfill a title when no earlier row with the same name has one."""

    ANYONE = "anyone"
    SAME_NAME = "same_name"
    NOBODY = "nobody"


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning options. The defaults keep every row and fill as many titles as possible.

    Strings that exactly match one of ``null_words`` are treated as null.
    """

    drop_duplicates: bool = False
    drop_invalid: bool = False
    backfill: Backfill = Backfill.ANYONE
    email_pattern: str = EMAIL_PATTERN
    date_formats: Sequence[str] = ()
    null_words: Sequence[str] = ()

    def without_null_words(self, employees: DataFrame) -> DataFrame:
        string_columns = [
            name
            for name, dtype in employees.dtypes
            if dtype == "string" and self.null_words
        ]
        return employees.withColumns(
            {name: null_if_in(name, self.null_words) for name in string_columns}
        )

    def start_time(self) -> Column:
        return parse_timestamp("start_date", self.date_formats)

    def checks(self) -> list[Check]:
        return [
            Check(
                "email", "Invalid email", ~is_valid_email("email", self.email_pattern)
            ),
            Check("start_date", "Invalid date", self.start_time().isNull()),
        ]

    def is_valid(self) -> Column:
        return error_count(self.checks()) == 0


STRICT_RULES = CleaningRules(
    drop_duplicates=True, drop_invalid=True, backfill=Backfill.SAME_NAME
)


@dataclass(frozen=True)
class Selection:
    """The employee rows matching the ``taken`` predicate, with the context to assign row ids.

    ``rows`` holds the file from the first selected row onward. For the preceding rows, only the
    count (``rows_before``) is needed.
    """

    rows: DataFrame
    taken: Column
    order: RowOrder
    rows_before: int

    @classmethod
    def whole(cls, employees: DataFrame, row_count: int | None = None) -> "Selection":
        return cls(employees, lit(True), file_order(employees, row_count), 0)

    @classmethod
    def part(
        cls, employees: DataFrame, predicate: Column, row_count: int
    ) -> "Selection":
        start_pos = employees.filter(predicate).agg(F.min("file_pos")).first()[0]
        tail_rows = employees.filter(col("file_pos") >= lit(start_pos))
        order = file_order(tail_rows)
        return cls(tail_rows, predicate, order, row_count - order.row_count)

    def with_file_row_ids(self, df: DataFrame) -> DataFrame:
        """Offset ``row_id`` so that it is relative to the whole file instead of ``rows``."""
        return df.withColumn("row_id", col("row_id") + self.rows_before)


@dataclass(frozen=True)
class EmployeeCleaner:
    """Infers EINs, optionally drops duplicate and invalid rows, fills titles and enriches.

    EIN inference is skipped without a ``lookup``, and enrichment without an ``enricher``.
    """

    lookup: DataFrame | None = None
    enricher: Enricher | None = None
    rules: CleaningRules = CleaningRules()

    def clean(self, selection: Selection) -> DataFrame:
        """Clean the selected rows and add ``row_id``."""
        rows = selection.rows
        is_selected = selection.taken
        retained = self.valid(self.repaired(rows.filter(is_selected)))
        if self.rules.drop_duplicates or self.rules.drop_invalid:
            title_source = retained
            excluded = rows.join(retained, "file_pos", "left_anti")
        else:
            title_source = self.rules.without_null_words(rows.filter(is_selected))
            excluded = rows.filter(~is_selected.eqNullSafe(True))
        return selection.with_file_row_ids(
            self.completed(retained, selection.order, excluded, title_source)
        )

    def errors(self, selection: Selection) -> DataFrame:
        """Return the selected rows' failed checks as ``row_id``, ``field`` and ``error_reason``."""
        is_invalid = (selection.taken & ~self.rules.is_valid()).alias("is_invalid")
        flagged = selection.rows.select("file_pos", "email", "start_date", is_invalid)
        invalid = selection.order.number_where(flagged, "row_id", col("is_invalid"))
        return find_failed_checks(
            selection.with_file_row_ids(invalid), self.rules.checks(), ["row_id"]
        )

    def repaired(self, employees: DataFrame) -> DataFrame:
        """Infer EINs and optionally deduplicate, keeping the first row and a ``copies`` count."""
        rows = self.rules.without_null_words(
            employees.select("file_pos", *EMPLOYEE_SCHEMA.names)
        )
        if self.lookup is not None:
            rows = with_inferred_ein(rows, self.lookup)
        if self.rules.drop_duplicates:
            rows = materialize(
                deduplicate_with_counts(rows, EMPLOYEE_SCHEMA.names, "file_pos")
            )
        return rows

    def valid(self, repaired: DataFrame) -> DataFrame:
        """Drop the ``copies`` column and, if ``drop_invalid`` is set, filter out invalid rows."""
        rows = repaired.drop("copies")
        return rows.filter(self.rules.is_valid()) if self.rules.drop_invalid else rows

    def completed(
        self,
        rows: DataFrame,
        order: RowOrder,
        excluded: DataFrame | None = None,
        title_source: DataFrame | None = None,
    ) -> DataFrame:
        """Fill titles, parse start dates and enrich. See :func:`fill_titles` for ``excluded``.

        Titles are computed on a three-column projection and materialized, so full rows are only
        read at write time. Pass ``title_source`` if it provides those columns more cheaply than
        ``rows``.
        """
        projected = (rows if title_source is None else title_source).select(
            "file_pos", "full_name", "title"
        )
        row_id_columns = [] if excluded is None else ["row_id"]

        def build_filled_rows() -> DataFrame:
            filled = fill_titles(projected, order, self.rules.backfill, excluded)
            titles = materialize(filled.select("file_pos", "title", *row_id_columns))
            return (
                rows.drop("title")
                .join(titles, "file_pos", "left")
                .withColumn("start_date", self.rules.start_time())
                .select(*row_id_columns, *rows.columns)
            )

        if self.enricher is None:
            return build_filled_rows()
        fetch_attributes = partial(self.enricher.attributes_for, rows)
        return self.enricher.attach(
            *run_concurrently(rows.sparkSession, build_filled_rows, fetch_attributes)
        )


def standard_cleaner(
    spark: SparkSession, data_dir: str, enricher: Enricher | None = None
) -> EmployeeCleaner:
    """Build a cleaner with default rules, the company lookup and, by default, a replay enricher."""
    lookup = read_table(spark, data_dir, "company_lookup")
    return EmployeeCleaner(lookup, enricher or build_replay_enricher(spark, data_dir))


def file_order(employees: DataFrame, row_count: int | None = None) -> RowOrder:
    """Return the ordering by ``file_pos``, both globally and within each ``full_name``."""
    return RowOrder(employees, "file_pos", "full_name", row_count)


def fill_titles(
    employees: DataFrame,
    order: RowOrder,
    backfill: Backfill,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Forward-fill null titles within each name, then backfill according to ``backfill``.

    Adds ``donor_pos``, the position of the row that supplied the title, and ``fill_kind``: present,
    forward, backward or none. If ``excluded`` provides the file's rows that are not in
    ``employees``, the same pass also adds ``row_id``.

    Titles are first matched by name, and each match is inserted as a placeholder row directly
    after its target row. Every row then takes the first title at or after its own position.
    """
    own_title = when(col("title").isNotNull(), struct("title", "file_pos"))
    rows = employees.withColumns({"_stand_in": lit(False), "_donor": own_title})
    rows = rows.unionByName(
        _find_title_donors(rows, order, backfill), allowMissingColumns=True
    )
    candidate = when(col("_donor").isNotNull(), struct("file_pos", "_donor"))
    scan_columns = {"_offer": ForwardFill(candidate)}
    row_id_columns = []
    if excluded is not None:
        # Excluded rows are only counted. Their _stand_in is null, so the filter that removes
        # placeholder rows drops them too.
        rows = rows.unionByName(excluded.select("file_pos"), allowMissingColumns=True)
        scan_columns["_rows_to_end"] = RunningSum(
            when(col("_stand_in"), 0).otherwise(1)
        )
        row_id_columns = [(order.row_count - col("_rows_to_end")).alias("row_id")]

    is_target_row = col("_offer.file_pos") == col("file_pos")
    donor = when(is_target_row | lit(backfill is Backfill.ANYONE), col("_offer._donor"))
    fill_kind = (
        when(donor.isNull(), "none")
        .when(col("title").isNotNull(), "present")
        .when(is_target_row & (donor["file_pos"] < col("file_pos")), "forward")
        .otherwise("backward")
    )
    fill_columns = {
        "title": donor["title"],
        "fill_kind": fill_kind,
        "donor_pos": donor["file_pos"],
    }
    return (
        order.scan(rows, scan_columns, backward=True, then_by=["_stand_in"])
        .filter(~col("_stand_in"))
        .withColumns(fill_columns)
        .select(*row_id_columns, *employees.columns, "fill_kind", "donor_pos")
    )


def _find_title_donors(
    rows: DataFrame, order: RowOrder, backfill: Backfill
) -> DataFrame:
    """Return ``file_pos`` and ``_donor`` for each null title fillable from a same-name row."""
    donor = col("_donor")
    donors = rows.select(
        "file_pos", "full_name", donor, donor.isNull().alias("_stand_in")
    )
    donors = order.scan(
        donors.dropna(subset="full_name"),
        {"_donor": ForwardFill(donor)},
        per_group=True,
    )
    if backfill is Backfill.SAME_NAME:
        donors = order.scan(
            donors, {"_donor": ForwardFill(donor)}, per_group=True, backward=True
        )
    return donors.filter(col("_stand_in") & donor.isNotNull()).drop("full_name")
