"""Tests that failed runs preserve existing output and that jobs clean up their staging data."""

from functools import partial

import pytest
from pyspark.sql.functions import col, raise_error, when

from forecourt.learning import band_guess, fair_price, slow_sales
from forecourt.plans import reports
from forecourt.plans.bands.band_reports import write_numbered_band_stats
from forecourt.plans.exports.ingest import ingest_exports, get_loaded_listings
from forecourt.plans.reports import MODEL_STATS, TooManyRejectedError, write_report
from forecourt.sources import storage
from forecourt.sources.replacement import RefreshableOutput, OutputTransaction
from forecourt.sources.sinks import write_lines, write_table
from forecourt.sources.workspace import stage, apply_staged_steps
from tests.support import (
    DEFAULT_LISTING,
    Stopped,
    make_df,
    listing,
    rows,
    stop,
    read_output_lines,
    write_files,
)


def list_entry_names(folder) -> list[str]:
    return sorted(path.name for path in folder.iterdir())


def read_folder_contents(folder) -> dict:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.fixture
def shared(spark, tmp_path, setting):
    """Point ``spark.checkpoint.dir`` at a fresh directory for the duration of a test."""
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    original_dir = spark.conf.get("spark.checkpoint.dir")
    spark.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))
    yield tmp_path / "shared"
    spark.conf.set("spark.checkpoint.dir", original_dir)


def test_failed_write_preserves_existing_text_output(spark, tmp_path):
    text_dir = tmp_path / "text"
    id_expr = col("id").cast("string")
    write_lines(spark.range(2), str(text_dir), id_expr, ["id"])
    failing_expr = when(col("id") < 90, id_expr).otherwise(raise_error("made to fail"))
    with pytest.raises(Exception, match="made to fail"):
        write_lines(spark.range(100), str(text_dir), failing_expr, ["id"])
    assert read_output_lines(text_dir) == ["0", "1"] and list_entry_names(tmp_path) == [
        "text"
    ]

    assert rows(write_lines(spark.range(7, 8), str(text_dir), id_expr, ["id"])) == [
        ("7",)
    ]
    (backup_dir,) = tmp_path.glob("_replaced/text-*")
    assert read_output_lines(backup_dir) == ["0", "1"] and list_entry_names(
        tmp_path
    ) == ["_replaced", "text"]


def test_report_outputs_are_replaced_atomically(spark, tmp_path, monkeypatch):
    def write(*prices, **options):
        source_df = make_df(spark, [listing(price=price) for price in prices])
        return write_report(
            spark, MODEL_STATS, source_df, str(tmp_path), True, True, **options
        )

    write("5", "free")
    before = read_folder_contents(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(reports, "write_lines", stop)
        write("6", "0")
    with pytest.raises(TooManyRejectedError, match="'bad_price': 2"):
        write("6", "0", "0", max_rejected=0.5)
    assert read_folder_contents(tmp_path) == before

    assert write("6", "0", max_rejected=0.5).first().max_price == 6
    assert "max=6.0" in read_output_lines(tmp_path / "text")[0]
    assert spark.read.parquet(str(tmp_path / "rejected")).first().price == "0"


def test_failed_run_adds_no_output_and_successful_run_archives_stale_output(
    spark, tmp_path
):
    def write(*prices, **options):
        source_df = make_df(spark, [listing(price=price) for price in prices])
        return write_report(spark, MODEL_STATS, source_df, str(tmp_path), **options)

    write("5")
    with pytest.raises(TooManyRejectedError):
        write("6", "0", as_text=True, max_rejected=0)
    assert list_entry_names(tmp_path) == ["report"]

    write("7", "0", as_text=True, keep_rejected=True)
    assert write("8").first().max_price == 8 and list_entry_names(tmp_path) == [
        "_replaced",
        "report",
    ]
    (backup_dir,) = tmp_path.glob("_replaced/text-*")
    assert "max=7.0" in read_output_lines(backup_dir)[0]

    write_files(tmp_path / "text", mine="keep this")
    write("9")
    assert list(read_folder_contents(tmp_path / "text").values()) == [b"keep this"]


def test_failed_commit_is_rolled_back(spark, tmp_path, monkeypatch):
    def fail_on_last_rename(session, source, target, rename=storage.rename):
        is_last = "_draft-" in source and target.endswith("/b")
        (stop if is_last else rename)(session, source, target)

    for name in "ab":
        write_table(spark.range(1), str(tmp_path / name))
    before = read_folder_contents(tmp_path)
    monkeypatch.setattr(storage, "rename", fail_on_last_rename)
    with pytest.raises(Stopped), OutputTransaction(spark) as transaction:
        for name in "ab":
            write_table(spark.range(5), transaction.draft(str(tmp_path / name)))
    assert read_folder_contents(tmp_path) == before


@pytest.mark.parametrize(
    ("module", "learn"),
    [(fair_price, fair_price.learn_prices), (slow_sales, slow_sales.learn_slow_sales)],
)
def test_model_and_tables_are_replaced_atomically(
    spark, tmp_path, monkeypatch, module, learn
):
    learn(spark, make_df(spark, [listing()]), str(tmp_path))
    before = read_folder_contents(tmp_path)
    output_names = list_entry_names(tmp_path)
    updated_df = make_df(spark, [listing(price="90000", daysonmarket="99")])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(module, "write_table", stop)
        learn(spark, updated_df, str(tmp_path))
    assert read_folder_contents(tmp_path) == before

    assert learn(spark, updated_df, str(tmp_path)).count() == 1
    assert list_entry_names(tmp_path) == ["_replaced", *output_names]
    assert sorted(read_folder_contents(tmp_path / "_replaced").values()) == sorted(
        before.values()
    )


def test_saving_model_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_files(tmp_path / "words", mine="keep this")
    with pytest.raises(ValueError, match="mine.csv"):
        band_guess.learn_bands(spark, make_df(spark, [listing()]), str(tmp_path))
    assert list(read_folder_contents(tmp_path).values()) == [b"keep this"]


def test_failed_load_preserves_all_ledger_files(spark, tmp_path, monkeypatch):
    ledger = tmp_path / "out" / "ledger"
    draft_flags = []

    def load(**prices):
        for name, price in prices.items():
            lines = [DEFAULT_LISTING, {**DEFAULT_LISTING, "price": price}.values()]
            write_files(tmp_path / "in", **{name: "\n".join(map(",".join, lines))})
        ingest_exports(
            spark, str(tmp_path / "in" / f"[{''.join(prices)}].csv"), str(ledger)
        )
        return [
            price
            for (price,) in rows(
                get_loaded_listings(spark, str(ledger)).select("price")
            )
        ]

    def fail_after_first_draft_rename(session, source, target, rename=storage.rename):
        draft_flags.append("_draft-" in source)
        (stop if draft_flags[-1] and sum(draft_flags) > 1 else rename)(
            session, source, target
        )

    assert load(a="1", b="2", c="3") == [1, 2, 3]
    before = read_folder_contents(ledger.parent)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(storage, "rename", fail_after_first_draft_rename)
        load(a="10", b="20", d="40")
    assert read_folder_contents(ledger.parent) == before

    assert load(a="10", b="20", d="40") == [3, 10, 20, 40]
    assert len(list(ledger.parent.glob("_replaced/*/source=*"))) == 2


def test_refreshable_output_deletes_only_its_own_versions(spark, tmp_path):
    write_table(spark.range(1), location := str(tmp_path / "report"))
    output = RefreshableOutput(spark, location)
    for size in (2, 3, 4):
        output.refresh(partial(write_table, spark.range(size)))
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert [
        spark.read.parquet(str(path)).count() for path in (backup_dir, location)
    ] == [1, 4]


def test_successful_and_failed_jobs_clean_up_checkpoint_dir(spark, tmp_path, shared):
    lines = [
        DEFAULT_LISTING,
        DEFAULT_LISTING.values(),
        {**DEFAULT_LISTING, "model_name": "Ka"}.values(),
        ["broken"],
    ]
    source = write_files(tmp_path / "in", one="\n".join(map(",".join, lines)))
    groups_df = write_report(
        spark, reports.COMPONENTS, source, str(tmp_path / "a"), True, True
    )
    bands_df = write_numbered_band_stats(spark, source, str(tmp_path / "b"))
    with pytest.raises(TooManyRejectedError):
        write_report(spark, MODEL_STATS, source, str(tmp_path / "c"), max_rejected=0)
    assert shared.exists() and read_folder_contents(shared) == {}
    assert (
        groups_df.first().members == ["Focus", "Ka"]
        and bands_df.first().listing_count == 2
    )


@pytest.mark.parametrize(
    "learn",
    [fair_price.learn_prices, slow_sales.learn_slow_sales, band_guess.learn_bands],
)
def test_training_writes_scores_and_cleans_up_checkpoint_dir(
    spark, tmp_path, shared, learn
):
    scores_df = learn(spark, make_df(spark, [listing()]), str(tmp_path / "model"))
    assert read_folder_contents(shared) == {} and scores_df.count() == 1
    assert rows(scores_df) == rows(
        spark.read.parquet(str(tmp_path / "model" / "scores"))
    )


def test_staged_steps_retain_only_latest_intermediate_result(spark, shared):
    staged_counts = []

    def step(df):
        staged_counts.append(len(list(shared.glob("forecourt/*"))))
        return stage(df).select((col("id") + 1).alias("id"))

    assert rows(apply_staged_steps(spark.range(1), [step] * 4)) == [
        (4,)
    ] and staged_counts == [0, 1, 1, 1]
    with pytest.raises(Stopped):
        apply_staged_steps(spark.range(1), [step, stop])
    assert len(list(shared.glob("forecourt/*"))) == 1
