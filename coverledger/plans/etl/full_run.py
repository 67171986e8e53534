"""Daily pipeline: load the three sources, build the three reports and run the employee ETL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lit

from coverledger.concurrency import run_concurrently
from coverledger.functions.numbers import zero_if_null
from coverledger.operators.enrichment import Enricher
from coverledger.operators.intervals import Intervals
from coverledger.plans.costs.spikes import SPIKE_REPORT, build_spike_report
from coverledger.plans.coverage.timeline import GAP_REPORT, build_gap_report
from coverledger.plans.domain import COVERAGE_KEYS, read_sources
from coverledger.plans.employees.cleaner import (
    CLEAN_TABLE,
    ERROR_REPORT,
    standard_cleaner,
)
from coverledger.plans.employees.headcount import ROSTER_REPORT, build_roster_report
from coverledger.plans.etl.incremental import IncrementalEtl
from coverledger.plans.ingest.maintenance import normalize_plans
from coverledger.sources.csv_files import read_csv
from coverledger.sources.literal import create_literal_df
from coverledger.sources.store import Snapshot, Store
from coverledger.sources.tables import read_table, union_tables


def benefits_full_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    enricher: Enricher | None = None,
) -> DataFrame:
    """Load plans, claims and employees, write the three reports and run the employee ETL.

    Outputs and watermarks are committed together after all writes finish. A rerun on the same
    ``output_dir`` overwrites the reports, while the ETL processes only new rows. Malformed lines in
    CSV sources are written to ``source_quarantine``. Returns the row count and a control total for
    each output, read back from its files.
    """
    store = Store(spark, output_dir)
    sources = read_sources(spark, data_dir, store)
    expected = read_table(spark, data_dir, "expected_counts", quarantine_in=store)
    etl = IncrementalEtl(store, standard_cleaner(spark, data_dir, enricher))

    with store.commit() as txn:
        txn.replace_all(**{**sources, "plans": normalize_plans(sources["plans"])})
        plans, claims, employees = map(txn.read, ("plans", "claims", "employees"))
        coverage = Intervals(plans, COVERAGE_KEYS, label="carrier_name")
        # Use the raw plans: watermarks include the time of day, which normalization drops.
        etl_sources = {**sources, "claims": claims, "employees": employees}
        run_concurrently(
            spark,
            lambda: GAP_REPORT.write(txn, build_gap_report(coverage)),
            lambda: SPIKE_REPORT.write(txn, build_spike_report(claims)),
            lambda: ROSTER_REPORT.write(txn, build_roster_report(employees, expected)),
            lambda: etl.write_data(etl_sources, draft=txn),
        )
    return _control_totals(store.snapshot())


def _control_totals(snapshot: Snapshot) -> DataFrame:
    spark = snapshot.store.spark
    outputs = (
        {CLEAN_TABLE: snapshot.read(CLEAN_TABLE)} if CLEAN_TABLE in snapshot else {}
    )
    for report in (GAP_REPORT, SPIKE_REPORT, ROSTER_REPORT, ERROR_REPORT):
        if report.name in snapshot:
            schema = snapshot.read(report.name).drop(*report.omitted).schema
            path = report.csv_path(snapshot.store)
            outputs[report.name] = read_csv(spark, path, schema, multiline=True)
    total_exprs = {
        GAP_REPORT.name: F.sum("gap_length_days"),
        # An empty-string EIN is read back from CSV as null.
        SPIKE_REPORT.name: count_distinct(coalesce("company_ein", lit(""))),
        ROSTER_REPORT.name: F.sum("observed"),
        ERROR_REPORT.name: count_if(col("field") == "email"),
        CLEAN_TABLE: count("company_ein"),
    }
    summaries = dict.fromkeys(
        total_exprs, create_literal_df(spark, [(0, 0)], "row_count long, total long")
    )
    for name, df in outputs.items():
        total = zero_if_null(total_exprs[name]).alias("total")
        summaries[name] = df.agg(count("*").alias("row_count"), total)
    return union_tables(summaries, "output_name")
