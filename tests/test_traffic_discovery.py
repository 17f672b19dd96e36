"""Shuffle volume tests for candidate key discovery."""

from pyspark.sql.functions import lit

from playmart.quality import discovery
from tests.support.traffic import stages_run


def test_long_values_are_shuffled_only_for_deduplication(spark, monkeypatch):
    monkeypatch.setattr(discovery, "PREVIEW_ROWS", 100)
    df = spark.range(10_000).selectExpr(
        "sha2(string(id), 512) AS one", "sha2(string(-id), 512) AS other"
    )
    with stages_run(spark) as stages:
        assert sorted(
            key.key_columns for key in discovery.find_minimal_keys(df).collect()
        ) == ["one", "other"]
    assert sum(stage.bytes_shuffled > 10_000 * 128 for stage in stages) == 1


def test_hash_collisions_do_not_affect_discovered_keys(spark, monkeypatch):
    monkeypatch.setattr(discovery, "PREVIEW_ROWS", 0)
    monkeypatch.setattr(discovery, "_digest", lambda key: lit(0))
    df = spark.range(12).selectExpr(
        "id AS serial", "id % 4 AS fast", "id div 4 AS slow"
    )
    assert sorted(
        key.key_columns for key in discovery.find_minimal_keys(df).collect()
    ) == ["fast,slow", "serial"]
