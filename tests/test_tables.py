"""Tests for table behavior under repeated and failed writes."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import at, list_data_files, frame, trade, make_trades_df
from tickloom.sources import raw
from tickloom.sources.folders import (
    Folder,
    materialize,
    get_checkpoint_folder,
    temporary_folder,
)
from tickloom.sources.schemas import MissingColumnsError
from tickloom.sources.tables import VersionedTable

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}


@pytest.fixture
def table(warehouse) -> VersionedTable:
    return VersionedTable(
        warehouse.root / "pairs", KEY_VALUE_SCHEMA, ["key"], fold_after=3
    )


def test_append_is_idempotent_per_load_id(spark, warehouse):
    trades = make_trades_df(spark, [trade(), trade("2026-01-13 00:00:00"), trade(None)])
    for load_id in ("first", "second", "second"):
        warehouse.raw_trades.append(trades.withColumn("undeclared", F.lit(1)), load_id)
    stored_trades = raw.trades(spark, warehouse.root.path)
    assert stored_trades.count() == 6
    assert warehouse.raw_trades.read().columns == trades.columns


def test_read_prunes_date_partitions(spark, warehouse):
    trades = [
        trade("23:59:59", 1.0),
        trade("2026-01-13 00:00:00", 2.0),
        trade(None, 3.0),
    ]
    warehouse.raw_trades.append(make_trades_df(spark, trades), "load")
    pruned_df = warehouse.raw_trades.read([at("00:00:00").date(), None])
    assert_same_rows(pruned_df.select("price"), [(1.0,), (3.0,)])
    assert not any("2026-01-13" in name for name in pruned_df.inputFiles())


def test_empty_load_writes_no_data_files(spark, warehouse):
    warehouse.raw_trades.append(make_trades_df(spark, []), "load")
    assert not list_data_files(warehouse.root.path)
    assert warehouse.raw_trades.read().isEmpty()


def test_write_with_missing_column_raises(spark, table):
    with pytest.raises(MissingColumnsError, match="value"):
        table.replace(frame(spark, KEY_VALUE_SCHEMA, []).drop("value"))


def test_upserts_and_deletes_survive_automatic_and_manual_compaction(spark, table):
    keys = [None, "a", "b", "c"]
    expected = {"untouched": -1, "c": -1}
    table.replace(frame(spark, KEY_VALUE_SCHEMA, expected.items()))
    for step in range(10):
        upsert_key = keys[step % 4]
        delete_key = keys[(step + 1) % 4]
        deletes_df = frame(spark, KEY_VALUE_SCHEMA, [(delete_key, None)])
        table.upsert(
            frame(spark, KEY_VALUE_SCHEMA, [(upsert_key, step)]),
            f"step-{step}",
            deletes_df,
        )
        expected[upsert_key] = step
        expected.pop(delete_key, None)
    assert_same_rows(table.read(), expected.items())
    assert len({Path(name).parent for name in table.read().inputFiles()}) <= 4

    table.compact()
    (current_dir,) = {Path(name).parent.name for name in table.read().inputFiles()}
    assert_same_rows(table.read(), expected.items())
    assert table.last_label() == "step-9"
    obsolete_names = {Path(path).name for path in table.obsolete_paths()}
    assert obsolete_names == set(table.folder.names()) - {current_dir, "_manifests"}


def test_upsert_directory_listings_stay_bounded_as_history_grows(
    spark, table, monkeypatch
):
    for step in range(5):
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("a", step)]))
    listings, list_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listings.append(list_names(folder)) or listings[-1],
    )
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("b", 0)]))
    assert_same_rows(table.read(), [("a", 4), ("b", 0)])
    assert max(map(len, listings)) <= 5 < len(list_names(table.folder))


def test_read_predicate_is_pushed_down_to_every_scan(spark, table):
    table.replace(
        frame(spark, KEY_VALUE_SCHEMA, [("old", 1), ("grows", 1), ("goes", 7)])
    )
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [("grows", 6)]))
    table.upsert(
        frame(spark, KEY_VALUE_SCHEMA, [("grows", 8)]),
        remove=frame(spark, KEY_VALUE_SCHEMA, [("goes", 7)]),
    )
    filtered_df = table.read(F.col("value") > 5)
    plan = get_physical_plan(filtered_df)
    assert plan.count("GreaterThan(value,5)") == plan.count("ReadSchema") == 3
    assert_same_rows(filtered_df, [("grows", 8)])


def test_temporary_folder_is_deleted_on_context_exit(spark):
    with temporary_folder(spark, "test") as folder:
        (folder / "note").write_bytes(b"kept for now")
        assert (folder / "note").read_bytes() == b"kept for now"
    assert not folder.exists()


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "good")
    snapshot_df = table.read()
    failing_df = spark.range(8).selectExpr(
        "id AS key", "if(id = 7, raise_error('lost'), 1) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "bad")
    assert_same_rows(table.read(), [("a", 1)])
    assert table.last_label() == "good"

    table.replace(frame(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert_same_rows(table.read(), [("b", 2)])
    assert_same_rows(snapshot_df, [("a", 1)])


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > checkpoints_before


def test_materialized_aggregate_joins_to_source_with_aqe_disabled(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    symbols = raw.tracked_symbols(session, awkward_dir)
    counts = materialize(symbols.groupBy("symbol").count())
    assert symbols.join(F.broadcast(counts), "symbol").count() == symbols.count()


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
