"""Test persisted tables under batch replays, failures and restarts."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from forecourt.plans.upkeep import publishing
from forecourt.plans.upkeep.incremental import BandStatsTable, ModelStatsTable
from forecourt.plans.upkeep.listings_table import ListingsTable
from forecourt.sources import storage
from forecourt.sources.keyed_table import KeyedTable
from forecourt.sources.sinks import write_table
from forecourt.sources.workspace import (
    new_scratch_folder,
    get_shared_folder,
    short_lived_scratch,
    stage,
)
from tests.support import Stopped, change, make_df, listing, rows, stop, write_tables

KEY_VALUE_SCHEMA = "key int, value string"


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert new_scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_short_lived_scratch_cleans_up_only_its_own_data(spark):
    staged_df = stage(spark.range(3))
    with short_lived_scratch():
        folder = new_scratch_folder(spark)
        write_table(staged_df, folder)
    assert not storage.exists(spark, folder) and staged_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="notes.txt"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def count_rows_on_disk(folder) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )


def test_small_upserts_do_not_rewrite_or_copy_existing_data(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["key"], buckets=8)

    initial_df = make_df(spark, [(key, "old") for key in range(500)], KEY_VALUE_SCHEMA)
    open_table().replace("all", initial_df, initial_df)
    initial_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("part-*.parquet")
    }
    for batch_id in range(5):
        updates_df = make_df(
            spark, [(key, f"new {batch_id}") for key in range(30)], KEY_VALUE_SCHEMA
        )
        open_table().replace(batch_id, updates_df, updates_df)
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in initial_mtimes.items()
    )
    # Each upsert wrote its 30 rows and one tombstone per row.
    assert count_rows_on_disk(tmp_path) == 500 + 5 * 2 * 30

    matched_df = open_table().lookup(make_df(spark, [(7, "")], KEY_VALUE_SCHEMA))
    assert rows(matched_df) == [(7, "new 4")] and open_table().read().count() == 500
    assert len({file.split("/")[-2] for file in matched_df.inputFiles()}) == 1
    open_table().replace("none", initial_df, initial_df.limit(0))
    assert open_table().read().isEmpty()


def test_long_run_writes_one_partition_per_batch_and_preserves_deletes(spark, tmp_path):
    expected = {key: ["old"] for key in range(12)}
    initial_df = make_df(spark, [(key, "old") for key in expected], KEY_VALUE_SCHEMA)
    KeyedTable(spark, str(tmp_path), ["key"]).append("all", initial_df)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for batch_id in range(10):
        key, values = batch_id % 7, [str(batch_id)] * (batch_id % 3)
        batch_df = make_df(spark, [(key, value) for value in values], KEY_VALUE_SCHEMA)
        if batch_id % 4 == 3:
            table.append(batch_id, batch_df)
            expected[key] += values
        else:
            table.replace(
                batch_id, make_df(spark, [(key, "")], KEY_VALUE_SCHEMA), batch_df
            )
            expected[key] = values
    assert rows(table.read()) == sorted(
        (key, value) for key in expected for value in expected[key]
    )
    partitions = {folder.name for folder in tmp_path.glob("data/*")}
    assert partitions == {f"batch_number={number}" for number in range(11)}


def test_snapshots_bound_files_read_and_replays_are_idempotent(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["key"], buckets=1, snapshot_every=6)

    expected = {}
    for batch_id in range(50):
        key = batch_id % 11
        expected[key] = [(key, str(batch_id))] * (batch_id % 3)
        open_table().replace(
            batch_id,
            make_df(spark, [(key, "")], KEY_VALUE_SCHEMA),
            make_df(spark, expected[key], KEY_VALUE_SCHEMA),
        )
        assert len(open_table().read().inputFiles()) <= 6
    replayed_df = make_df(spark, [(1, "replayed")], KEY_VALUE_SCHEMA)
    for batch_id in range(50):
        open_table().replace(batch_id, replayed_df, replayed_df)
    assert rows(open_table().read()) == sorted(
        row for key_rows in expected.values() for row in key_rows
    )
    assert (
        len(open_table().lookup(replayed_df).inputFiles()) <= 6
        and open_table().last_batch() == "49"
    )


def test_failure_during_snapshot_loses_no_data(spark, tmp_path, monkeypatch):
    def append_batch(batch_id):
        table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)
        table.append(batch_id, make_df(spark, [(1, batch_id)], KEY_VALUE_SCHEMA))
        return "".join(value for _, value in rows(table.read()))

    def write_applied_markers_only(
        session, location, text, write_note=storage.write_note
    ):
        (write_note if "applied" in location else stop)(session, location, text)

    assert [append_batch("a"), append_batch("b")] == ["a", "ab"]
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(storage, "write_note", write_applied_markers_only)
        append_batch("c")
    assert [append_batch(batch_id) for batch_id in "bcad"] == [
        "ab",
        "abc",
        "abc",
        "abcd",
    ]


def test_keyed_table_is_stored_as_plain_partitioned_parquet(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    key_df = make_df(spark, [(1, "")], KEY_VALUE_SCHEMA)
    table.append("empty", key_df.limit(0))
    assert rows(table.read()) == rows(table.lookup(key_df)) == []
    for batch_id in ("z", "a", "z"):
        table.replace(
            batch_id, key_df, make_df(spark, [(1, batch_id)], KEY_VALUE_SCHEMA)
        )
    assert rows(table.read()) == [(1, "a")]
    assert [folder.name for folder in tmp_path.iterdir()] == ["data"]
    stored_df = spark.read.parquet(str(tmp_path / "data")).where("NOT _is_marker")
    assert rows(stored_df["batch_number", "value"]) == [(1, "z"), (2, "a")]


def test_table_with_commit_log_is_not_treated_as_empty(spark, tmp_path):
    (tmp_path / "commits").mkdir()
    with pytest.raises(ValueError, match="rebuild"):
        KeyedTable(spark, str(tmp_path), ["key"])


def test_failure_before_commit_leaves_keyed_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def apply_batch(batch_id):
        table = KeyedTable(spark, str(tmp_path), ["key"])
        table.accumulate(
            batch_id, make_df(spark, [(1, batch_id)], KEY_VALUE_SCHEMA), lambda df: df
        )
        return [value for _, value in rows(table.read())]

    apply_batch("a")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(storage, "write_note", stop)
        apply_batch("b/2")
    assert apply_batch("a") == ["a"]
    assert apply_batch("b/2") == apply_batch("b/2") == ["a", "b/2"]


def test_stale_update_does_not_restore_removed_listing(spark, tmp_path):
    table = ListingsTable(spark, str(tmp_path))
    table.store(
        make_df(
            spark, [listing(listing_id=listing_id) for listing_id in (1, 1, 2, 3, None)]
        )
    )
    newer = [change(1, 1, "remove", 9), change(2, 2, "update", 9, price=None)]
    older = [
        change(3, 1, "update", 1),
        change(4, 2, "update", 1),
        change(5, 4, "add", 1),
        *newer,
    ]
    for batch_id, changes in [("newer", newer), ("older", older), ("newer", newer)]:
        table.merge(batch_id, make_df(spark, changes, "listing_changes"))
    assert rows(table.read()["listing_id", "price", "change_id"]) == [
        (None, "10000", None),
        (2, None, 2),
        (3, "10000", None),
        (4, "10000", 5),
    ]


def test_duplicate_batch_is_counted_once(spark, tmp_path):
    batches = {
        "may": listing(price="100.01"),
        "june": listing(price="100.02", year="2018"),
    }
    for batch_id in ("may", "june", "may"):
        table = ModelStatsTable(spark, str(tmp_path))
        table.merge(make_df(spark, [batches[batch_id]]), lit(batch_id))
    assert rows(table.read()) == [
        ("Ford", "Focus", 2, 100.01, 100.02, 100.02, [2018, 2020], 2)
    ]


def test_refresh_is_idempotent(spark, tmp_path):
    listings_df = make_df(spark, [listing(), listing(listing_id=2, city="Elko")])
    changes_df = make_df(
        spark, [change(1, 1, "update", 0, price="60000")], "listing_changes"
    )
    table = BandStatsTable(spark, str(tmp_path))
    table.add("dump", listings_df)
    for _ in range(2):
        assert rows(table.refresh("feed", listings_df, changes_df)) == [
            ("Reno", 2020, "high", 0, 1, None, 10),
            ("Reno", 2020, "low", 1, 0, 10, None),
        ]
        assert rows(table.read()) == [
            ("Elko", 2020, "low", 1, 10),
            ("Reno", 2020, "high", 1, 10),
        ]


def test_change_is_applied_exactly_once_across_batch_ids_and_failures(
    spark, tmp_path, monkeypatch
):
    listings_df = make_df(
        spark, [listing(), listing(), listing(listing_id=2, city="Elko")]
    )
    first_changes = [change(1, 1, "update", 5, price="60000"), change(2, 3, "add", 5)]
    second_changes = [change(3, 1, "update", 4), change(4, 3, "remove", 6)]
    second_changes.append(change(5, 2, "update", 6, city="Ely"))
    table = BandStatsTable(spark, str(tmp_path))
    table.add("dump", listings_df)

    def refresh(batch_id, changes):
        diff_df = table.refresh(
            batch_id, listings_df, make_df(spark, changes, "listing_changes")
        )
        return rows(diff_df["city", "price_band", "old_count", "new_count"])

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(KeyedTable, "accumulate", stop)
        refresh("stopped", first_changes)
    assert refresh("again", first_changes) == []
    assert rows(table.read().drop("year", "days_sum")) == [
        ("Elko", "low", 1),
        ("Reno", "high", 1),
        ("Reno", "low", 1),
    ]
    expected_diff = [("Elko", "low", 1, 0), ("Ely", "low", 0, 1), ("Reno", "low", 1, 0)]
    assert refresh("more", first_changes + second_changes) == expected_diff
    assert rows(table.read()) == [
        ("Ely", 2020, "low", 1, 10),
        ("Reno", 2020, "high", 1, 10),
    ]


def test_publishing_resumes_after_failure_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    input_path = str(tmp_path / "listings.parquet")
    output_dir = tmp_path / "out"
    write_report = publishing.write_report
    attempted_reports = []
    failing_reports = ["model_stats"]

    def write_or_fail(session, report, raw, folder, **options):
        name = folder.rpartition("/")[2]
        attempted_reports.append(name)
        return (stop if name in failing_reports else write_report)(
            session, report, raw, folder, **options
        )

    monkeypatch.setattr(publishing, "write_report", write_or_fail)
    write_tables(tmp_path, listings=[listing(), listing(model_name="Ka")])
    with pytest.raises(Stopped):
        publishing.publish_reports(spark, input_path, str(output_dir))
    assert not (output_dir / "manifest").exists()

    attempted_reports.clear()
    failing_reports.clear()
    manifest = rows(publishing.publish_reports(spark, input_path, str(output_dir)))
    assert attempted_reports == ["model_stats"]
    assert manifest == [
        ("model_stats", 2, 2),
        ("price_band_report", 1, 2),
        ("similar_components", 1, 2),
    ]

    write_tables(tmp_path, listings=[listing()])
    failing_reports.extend(publishing.PUBLISHED)
    with pytest.raises(Stopped):
        publishing.publish_reports(spark, input_path, str(output_dir))
    assert (
        len(attempted_reports) == 4
        and spark.read.parquet(str(output_dir / "manifest")).isEmpty()
    )
