"""Tests for reading CSV files from disk. The malformed lines are synthetic."""

import gzip

import pytest

from forecourt.plans.exports.datasets import check_folders, write_dataset_reports
from forecourt.plans.exports.ingest import (
    ingest_exports,
    get_loaded_listings,
    get_quarantined_lines,
)
from forecourt.plans.exports.typed_tables import load_folders, read_tables
from forecourt.plans.exports.uploads import scan_dealer_files
from forecourt.plans.reports import MODEL_STATS
from forecourt.sources.csv_lines import CsvLines, restore_archived_folders
from forecourt.sources.listings import MissingColumnsError, read_listings
from tests.support import make_df, rows, write_files

HEADER = "make_name,model_name,price,year,horsepower,engine_displacement"
FOCUS_RECORD = "Ford,Focus,10000,2020,120,2000"


def test_field_count_rules(spark, tmp_path):
    content = 'a,b,c\n1,"x ""q"", y",3\na,b,c\n4,5\n6,7,8,9\n10\n11,"cut\n'
    csv = CsvLines.from_folders(spark, [write_files(tmp_path, one=content)])
    expected_by_arity = {
        "exact": "1",
        "enough": "1 4 6",
        "at_most": "1 10 4",
        "any": "1 10 4 6",
    }
    for arity, expected in expected_by_arity.items():
        records_df = csv.records(["a", "b"], arity, needed=["a", "b"])
        assert [a for (a,) in rows(records_df.select("a"))] == expected.split()


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    folder = write_files(
        tmp_path,
        one="\N{BYTE ORDER MARK}price, city \r\n1,Reno\r\n",
        two='city,x,price\n"A, B",,2',
    )
    (tmp_path / "three.csv.gz").write_bytes(gzip.compress(b"price\n3\n"))
    listings_df = read_listings(spark, folder, ["price", "city"])
    assert rows(listings_df) == [("1", "Reno"), ("2", "A, B"), ("3", None)]
    with pytest.raises(MissingColumnsError) as exc_info:
        read_listings(spark, folder, ["year", "price", "vin"])
    assert exc_info.value.columns == ["year", "vin"]


def test_header_applies_to_all_input_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    folder = write_files(
        tmp_path, big="price\n" + "".join(f"{n}\n" for n in range(2000))
    )
    prices = read_listings(spark, folder, ["price"]).collect()
    assert sorted(int(row.price) for row in prices) == list(range(2000))


def test_restored_files_match_archived_records(spark, tmp_path):
    lines = ["n,text", *[f"{n},ends in\r" for n in range(40)], "n,text"]
    lines_df = make_df(
        spark,
        [("a/b", 7, *numbered_line) for numbered_line in enumerate(lines)],
        "export_lines",
    )
    archive = CsvLines.from_table(lines_df)
    folders = restore_archived_folders(
        lines_df, ["a/b"], str(tmp_path / "csv"), lines_per_file=10
    )
    restored = CsvLines.from_folders(spark, folders.values())
    assert restored.headers.count() == 5
    before, after = (
        rows(csv.records(["n", "text"])["n", "text"]) for csv in (archive, restored)
    )
    assert before == after and len(after) == 40


def test_multiline_load_infers_schema_despite_repeated_header(spark, tmp_path):
    folder = write_files(tmp_path / "a", one='a, b,c\n1,"x\n""y""",2.5\na, b,c\n2,,\n')
    load_folders(spark, {"may": folder}, str(tmp_path / "out"), multiline=True)
    typed_df = read_tables(spark, str(tmp_path / "out"))["may"]
    assert rows(typed_df["a", "b", "c"]) == [(1, 'x\n"y"', 2.5), (2, None, None)]


def test_scan_dealer_files_reads_folder_and_skips_invalid_files(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        good='b,a\r\n"two\nlines",1\r\n1,2,3\r\n',
        cut='a,b\n"1',
        short="a\n1\n",
    )
    records_df = scan_dealer_files(spark, folder, str(tmp_path / "skipped"), ["a", "b"])
    assert rows(records_df.drop("upload_id")) == [("1", "two\nlines")]
    skipped = rows(spark.read.parquet(str(tmp_path / "skipped")))
    assert [(path.rpartition("/")[2], *details) for path, *details in skipped] == [
        ("cut.csv", "ill_formed", []),
        ("short.csv", "missing_columns", ["b"]),
    ]


def test_unusable_datasets_are_logged_and_stale_partitions_removed(
    spark, tmp_path, caplog
):
    header_without_year = HEADER.replace("year", "age")
    datasets = {
        "ok": write_files(tmp_path / "a", one=f'{HEADER}\n{FOCUS_RECORD}\nKia,"Rio\n'),
        "empty": write_files(tmp_path / "b", one=HEADER),
        "missing_columns": write_files(
            tmp_path / "c", one=f"{header_without_year}\n{FOCUS_RECORD}"
        ),
        "no_valid_rows": write_files(tmp_path / "d", one=f"{HEADER}\nFord"),
        "missing": str(tmp_path / "e"),
    }
    output = tmp_path / "out"
    (output / "report" / "dataset=stale").mkdir(parents=True)
    report_df = write_dataset_reports(spark, MODEL_STATS, datasets, str(output))

    assert rows(report_df) == [("ok", "Ford", "Focus", 1, 10000, 10000, 10000, [2020])]
    assert [partition.name for partition in output.glob("report/dataset=*")] == [
        "dataset=ok"
    ]
    status_df = spark.read.parquet(str(output / "status"))
    assert rows(status_df["dataset", "status"]) == [
        (label, label) for label in sorted(datasets)
    ]
    assert (
        "Skipping dataset missing_columns: missing_columns (lacks year)"
        in caplog.messages
    )
    assert len(caplog.messages) == 4
    assert rows(
        spark.read.parquet(str(output / "rejected"))["line", "reject_reason"]
    ) == [
        ("Ford", "missing_model_name"),
        (FOCUS_RECORD, "bad_year"),
        ('Kia,"Rio', "ill_formed"),
    ]


def test_check_folders_when_all_datasets_are_missing(spark, tmp_path):
    status_df = check_folders(spark, {"gone": str(tmp_path / "gone")})
    assert rows(status_df) == [("gone", "missing", 0, 0, 0, [], None)]


def test_reingesting_file_overwrites_only_its_rows(spark, tmp_path):
    output = str(tmp_path / "out")
    initial_source = write_files(
        tmp_path / "a", one=f"{HEADER}\n{FOCUS_RECORD}\nKia\nKia,Rio,9,19,90,1200"
    )
    ingest_exports(spark, initial_source, output)
    assert rows(get_quarantined_lines(spark, output)["outcome", "reason"]) == [
        ("malformed", "short"),
        ("rejected", "bad_year"),
    ]

    ingest_exports(
        spark,
        write_files(tmp_path / "b", two=f"{HEADER}\n{FOCUS_RECORD}\n{FOCUS_RECORD}"),
        output,
    )
    audit_df = ingest_exports(spark, write_files(tmp_path / "a", one=HEADER), output)
    assert rows(audit_df.drop("folder", "file_id")) == [
        (1, 1, 0, 0, 0, 0),
        (3, 1, 0, 0, 2, 20000),
    ]
    assert get_quarantined_lines(spark, output).isEmpty()
    assert (
        rows(get_loaded_listings(spark, output)["price", "year"])
        == [(10000.0, 2020)] * 2
    )
