"""Registry of the jobs that the CLI exposes by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from coverledger.plans.costs import companies, spikes
from coverledger.plans.coverage import exposure, timeline
from coverledger.plans.employees import (
    cleaning,
    enrichment,
    headcount,
    identity,
    staging,
)
from coverledger.plans.etl import facts, full_run, history, merges, runs, warehouse
from coverledger.plans.ingest import (
    discovery,
    maintenance,
    source_load,
    table_load,
    uploads,
)
from coverledger.plans.models import anomalies, forecast, titles
from coverledger.plans.quality import (
    checks,
    diagnosis,
    estimates,
    feeds,
    monitors,
    skew,
)
from coverledger.streaming import claims, coverage, employees, silences
from coverledger.streaming.runner import StreamJob

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, list[Job]] = {
    "Loading and merging": [
        full_run.benefits_full_run,
        runs.employee_etl,
        runs.incremental_etl,
        runs.incremental_etl_by_person,
        runs.incremental_etl_run_log,
        runs.incremental_etl_restart,
        runs.reprocess_merge_history,
        facts.fact_employees,
        facts.fact_plans,
        facts.fact_claims,
        warehouse.warehouse_build,
        merges.employee_upsert,
        history.employee_history,
        merges.claims_feed_merge,
    ],
    "Coverage": [
        timeline.coverage_gap_report,
        timeline.stitch_carrier_spans,
        timeline.stitch_total_coverage,
        timeline.coverage_segments,
        timeline.segment_carriers,
        timeline.carrier_transitions,
        timeline.double_coverage_periods,
        exposure.uncovered_claims,
        exposure.carrier_monthly_costs,
        exposure.gap_exposure,
        exposure.employee_coverage_wait,
        exposure.expiring_coverage,
    ],
    "Claim costs": [
        spikes.cost_spike_report,
        spikes.rolling_claim_costs,
        spikes.cost_spikes_full_history,
        spikes.spike_episodes,
        spikes.spike_top_claims,
        spikes.spikes_from_duplicates,
        companies.company_overview,
        companies.industry_cost_per_employee,
    ],
    "Employees": [
        headcount.roster_mismatch_report,
        headcount.roster_after_cleaning,
        cleaning.clean_employees,
        cleaning.clean_employees_strict,
        cleaning.employee_validation_errors,
        cleaning.dedupe_employee_rows,
        cleaning.title_fill_audit,
        cleaning.ein_inference_by_domain,
        staging.stage_employees,
        staging.extract_note_fields,
        staging.employee_preview,
        enrichment.enrich_with_retry,
        enrichment.enrich_cached,
        identity.near_duplicate_employees,
        identity.employee_identity_clusters,
        identity.affiliated_company_groups,
    ],
    "Files": [
        uploads.csv_schema_contract_check,
        uploads.csv_claims_ingest,
        uploads.csv_employees_ingest,
        discovery.csv_header_sanitize,
        discovery.csv_column_types,
        table_load.csv_table_load,
        source_load.csv_sources_load,
        maintenance.csv_folder_round_trip,
        maintenance.lookup_json_merge,
        maintenance.normalize_plan_dates,
    ],
    "Data quality": [
        checks.table_profile,
        checks.key_and_null_checks,
        checks.plan_validation_errors,
        checks.invalid_date_layouts,
        checks.duplicate_claim_ids,
        checks.orphan_company_keys,
        checks.row_count_reconciliation,
        monitors.source_freshness,
        monitors.daily_volume_anomalies,
        monitors.rows_lost_to_marks,
        monitors.arrival_delays,
        skew.join_fanout,
        skew.partition_skew,
        skew.approx_heavy_keys,
        estimates.approx_key_cardinality,
        estimates.approx_claim_quantiles,
        feeds.feed_comparison,
        feeds.feed_claim_diff,
        feeds.repeatable_claim_sample,
        diagnosis.feed_regression_diagnosis,
    ],
    "Models": [
        titles.learned_title_fill,
        forecast.claim_cost_forecast,
        anomalies.claim_anomaly_scores,
    ],
    "Streams": [
        employees.stream_clean_employees,
        employees.stream_employee_upsert,
        employees.stream_roster_mismatch,
        claims.stream_dedupe_claims,
        claims.stream_daily_claim_totals,
        claims.stream_cost_spikes,
        coverage.stream_coverage_gaps,
        silences.stream_feed_silences,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for area_jobs in JOBS_BY_AREA.values() for job in area_jobs
}

# Streaming jobs available to the ``watch`` command.
STREAMS: dict[str, type[StreamJob]] = {
    "clean_employees": employees.CleanEmployees,
    "employee_upsert": employees.LatestPeople,
    "roster_mismatch": employees.RosterMismatch,
    "dedupe_claims": claims.DistinctClaims,
    "daily_claim_totals": claims.DailyClaimTotals,
    "cost_spikes": claims.CostSpikeAlerts,
    "coverage_gaps": coverage.CoverageGaps,
    "feed_silences": silences.FeedSilences,
}
