"""Test each stream on out-of-order micro-batches, with a mid-batch failure and a restart."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.cli import STREAMS
from forecourt.streaming import batches, change_feed, live_reports, sql, upload_feed
from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    change,
    run_cases_concurrently,
    run_sql,
    stop,
    write_tables,
)

NUM_BATCHES = 3


@pytest.fixture(scope="module")
def tables(data_root):
    return awkward.load_tables_with_edge_cases(data_root / "sf0.001")


@pytest.fixture(scope="module")
def folder(tmp_path_factory, tables):
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, tables, folder):
    root = tmp_path_factory.mktemp("streams")
    # Each state partition writes several files per batch, and two give the same coverage as eight.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    applied_batch_ids = {name: [] for name in STREAMS}

    def run_batches_failing_once(stream, output, apply, *args, **kwargs):
        def apply_then_fail_once(batch_df, batch_id):
            apply(batch_df, batch_id)
            applied_batch_ids[Path(output).name].append(batch_id)
            if applied_batch_ids[Path(output).name] == [0, 1]:
                stop()

        batches.run_batches(stream, output, apply_then_fail_once, *args, **kwargs)

    def run_with_restart(name):
        run_stream, table_name = STREAMS[name]
        shuffled_rows = random.Random(name).sample(
            tables[table_name], len(tables[table_name])
        )
        input_dir = root / f"{name}-inbox"
        input_dir.mkdir()
        for part in range(NUM_BATCHES):
            pq.write_table(
                make_arrow_table(shuffled_rows[part::NUM_BATCHES], table_name),
                input_dir / f"{part}.parquet",
            )
        stream_df = batches.read_stream(
            session, str(input_dir), table_name, files_per_batch=1
        )
        extra_args = [f"{folder}/listings.parquet"] if name == "deal_alerts" else []
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream(stream_df, *extra_args, str(root / name))
        return (
            run_stream(stream_df, *extra_args, str(root / name)).collect(),
            applied_batch_ids[name],
            root / name,
        )

    with pytest.MonkeyPatch.context() as patch:
        for module in (change_feed, live_reports, upload_feed):
            patch.setattr(module, "run_batches", run_batches_failing_once)
        return run_cases_concurrently(run_with_restart, STREAMS)


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_matches_batch_query(results, folder, name):
    actual, applied_batch_ids, _ = results[name].result()
    assert applied_batch_ids == [0, 1, 1, 2]
    assert_same_rows(actual, run_sql(getattr(sql, f"STREAM_{name.upper()}"), folder)[1])


def test_late_changes_are_recorded_exactly_once(spark, results):
    daily_rows, _, output_dir = results["daily_activity"].result()
    late_ids = [
        row.change_id
        for row in batches.read_appended_batches(
            spark, str(output_dir / "late")
        ).collect()
    ]
    assert (
        len(late_ids)
        == len(set(late_ids))
        == sum(day.late_count for day in daily_rows)
        > 0
    )


def test_every_uploaded_record_is_loaded_or_quarantined(spark, results):
    uploads, _, output_dir = results["upload_ingest"].result()
    listings_df = batches.read_appended_batches(spark, str(output_dir / "listings"))
    assert listings_df.count() == sum(upload.loaded_count for upload in uploads)
    assert {("price", "double"), ("year", "int"), ("upload_id", "bigint")} <= set(
        listings_df.dtypes
    )
    quarantined_count = sum(
        upload.rejected_count + (upload.status != "loaded") for upload in uploads
    )
    assert (
        batches.read_appended_batches(spark, str(output_dir / "quarantine")).count()
        == quarantined_count
    )


@pytest.mark.parametrize(
    "name", ["model_stats", "price_band_words", "similar_components"]
)
def test_live_report_is_readable_as_plain_parquet(results, name):
    report_rows, _, output_dir = results[name].result()
    assert_same_rows(
        [row.values() for row in pq.read_table(output_dir / "report").to_pylist()],
        report_rows,
    )


def test_history_is_appended_and_never_copied(results, tables):
    history = pq.read_table(results["time_to_removal"].result()[2] / "history" / "data")
    changes = tables["listing_changes"]
    delivered = [row for row in changes if row["change_type"] in ("add", "remove")]
    assert (
        len({row["change_id"] for row in delivered}) <= len(history) <= len(delivered)
    )


def test_late_change_rewrites_only_subsequent_results(spark, tmp_path):
    price_drops = [change(n, 1, "update", n, price=str(1_000 - n)) for n in range(200)]
    (input_dir := tmp_path / "inbox").mkdir()
    late_changes = [change(999, 1, "update", 198.5, price="5")]
    for name, changes in (("old", price_drops), ("late", late_changes)):
        pq.write_table(
            make_arrow_table(changes, "listing_changes"), input_dir / f"{name}.parquet"
        )
        stream_df = batches.read_stream(spark, str(input_dir), "listing_changes")
        drops_df = change_feed.keep_price_drops(stream_df, str(tmp_path / "out"))
    assert sorted(row.change_id for row in drops_df.collect()) == [*range(1, 199), 999]
    # The second run wrote one new price drop, plus tombstones for the late change and the next one.
    assert len(pq.read_table(tmp_path / "out" / "results" / "data")) == 199 + 3


def test_change_id_deduplication_uses_single_state_store(results):
    assert len(list(results["deal_alerts"].result()[2].glob("_progress/state/*"))) == 1
