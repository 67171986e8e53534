"""Test that streaming jobs handle more data by adding tasks rather than increasing task size."""

from pyspark.sql.functions import col, expr

from coverledger.session import session_settings
from coverledger.streaming import claims
from coverledger.streaming.replay import replay_history
from tests.support import generate_claims, collect_stage_metrics

NUM_COMPANIES = 40_000


def test_history_replay_writes_without_sorting(spark, tmp_path):
    received_at = expr("received_at + make_dt_interval(int(claim_id % 9))")
    history_df = generate_claims(spark, 9000).withColumn("received_at", received_at)
    history_df.write.parquet(history_dir := str(tmp_path / "history"))
    batches = replay_history(
        spark.read.parquet(history_dir), inbox_dir := str(tmp_path / "inbox"), 3
    )

    (write_stage,) = [
        s
        for s in collect_stage_metrics(spark, lambda: list(batches))
        if s.outputRecords()
    ]
    assert write_stage.peakExecutionMemory() == 0
    assert spark.read.parquet(inbox_dir).count() == 9000


def test_spike_recomputation_parallelism_scales_with_state_size(
    spark, store, monkeypatch
):
    # Cluster thresholds, scaled down to match the test data volume.
    monkeypatch.setattr(claims, "TASK_BYTES", 64 << 10, raising=False)
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    company_ein = col("claim_id").cast("string")
    batch_df = generate_claims(spark, NUM_COMPANIES).withColumn(
        "company_ein", company_ein
    )

    with session_settings(spark, single_partition_conf):
        stages = collect_stage_metrics(
            spark, lambda: claims.CostSpikeAlerts(store).process(batch_df, 0)
        )
    write_stage_id = min(s.stageId() for s in stages if s.outputRecords())
    recompute_stages = [s for s in stages if s.stageId() > write_stage_id]
    assert (
        0
        < max(s.shuffleReadRecords() / s.numTasks() for s in recompute_stages)
        < NUM_COMPANIES / 4
    )
