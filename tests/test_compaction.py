"""Compacting an analytics table in place."""

from tidemark.sinks.analytics import append_enriched, compact_enriched, read_analytics


def test_compaction_leaves_partitions_without_copies_alone(spark, tmp_path):
    """Batch 1 holds only a later copy, and so is left without rows; batch 2 holds no copy at all."""
    target = str(tmp_path / "table")
    for batch_id, rows in enumerate([[(1, "first"), (2, "x")], [(1, "later")], [(3, "y")]]):
        batch = spark.createDataFrame(rows, "event_id long, device string")
        append_enriched(batch, target, batch_id, "run 1:a", ["event_id", "device"])
    files = set((tmp_path / "table").glob("*/_batch=2/*.parquet"))
    assert compact_enriched(spark, target) == 1
    assert sorted(map(tuple, read_analytics(spark, target).collect())) == [(1, "first"), (2, "x"), (3, "y")]
    assert set((tmp_path / "table").glob("*/_batch=2/*.parquet")) == files
    assert compact_enriched(spark, target) == 0
