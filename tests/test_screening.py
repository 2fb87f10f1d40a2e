"""Test line numbering, row counts and single-pass file scans. Invalid inputs are synthetic."""

import gzip
from collections import Counter

import pytest

from forecourt.operators.screening import read_counts
from forecourt.plans.exports.datasets import write_dataset_reports
from forecourt.plans.exports.ingest import (
    ingest_exports,
    get_loaded_listings,
    get_quarantined_lines,
)
from forecourt.plans.quality.validation import write_quarantine
from forecourt.plans.reports import MODEL_STATS, write_report
from tests.support import (
    make_df,
    listing,
    measured_stages,
    rows,
    get_text_scan_stages,
    write_files,
)

HEADER = "make_name,model_name,price,year,horsepower,engine_displacement"
INVALID_LINES = {
    0: ("Kia,Rio,free,2020,90,1200", "bad_price"),
    1: ('Kia,"Rio', "ill_formed"),
}
LINES = [HEADER]
for number in range(2, 1_201):
    unusual = {**INVALID_LINES, 2: ("",), 3: (HEADER,)}.get(number % 97)
    LINES.append(unusual[0] if unusual else f"Ford,Focus,{number},2020,120,2000")
EXPECTED_REJECTED_ROWS = [
    (number, *INVALID_LINES[number % 97])
    for number in range(2, 1_201)
    if number % 97 in INVALID_LINES
]
EXPECTED_VALID_COUNT = sum(line.startswith("Ford") for line in LINES)


@pytest.fixture
def many_splits(setting):
    setting("spark.sql.files.minPartitionNum", "12")
    setting("spark.sql.files.openCostInBytes", "3000")


def count_scanned_lines(spark, stages) -> int:
    return sum(scan.inputRecords() for scan in get_text_scan_stages(spark, stages))


def test_report_and_quarantine_share_single_scan_with_line_numbers(
    spark, tmp_path, many_splits
):
    input_dir = write_files(
        tmp_path / "in", a="\r\n".join(LINES), b="\n".join(LINES) + "\n"
    )
    with measured_stages(spark) as stages:
        report_df = write_report(
            spark, MODEL_STATS, input_dir, str(tmp_path / "out"), keep_rejected=True
        )
    (scan,) = get_text_scan_stages(spark, stages)
    assert scan.numTasks() > 8 and scan.inputRecords() == 2 * len(LINES)

    quarantine_dir = str(tmp_path / "out" / "rejected")
    rejected_df = spark.read.parquet(quarantine_dir)[
        "file_id", "line_no", "raw_text", "reject_reason"
    ]
    assert [row[1:] for row in rows(rejected_df)] == EXPECTED_REJECTED_ROWS * 2
    reason_counts = Counter(reason for *_, reason in EXPECTED_REJECTED_ROWS * 2)
    assert read_counts(spark, quarantine_dir) == {
        "kept": 2 * EXPECTED_VALID_COUNT,
        **reason_counts,
    }
    assert report_df.first().listing_count == 2 * EXPECTED_VALID_COUNT


def test_ingest_preserves_line_numbers_of_loaded_and_quarantined_rows(
    spark, tmp_path, many_splits
):
    output_dir = str(tmp_path / "out")
    ingest_exports(spark, write_files(tmp_path / "in", a="\n".join(LINES)), output_dir)
    assert (
        rows(get_quarantined_lines(spark, output_dir)["line_no", "line", "reason"])
        == EXPECTED_REJECTED_ROWS
    )
    assert (
        get_loaded_listings(spark, output_dir).where("line_no = price").count()
        == EXPECTED_VALID_COUNT
    )


@pytest.mark.parametrize("prices", [[], ["1"], ["1", "0", "0"]])
def test_write_quarantine_records_row_counts(spark, tmp_path, prices):
    write_quarantine(
        spark, make_df(spark, [listing(price=price) for price in prices]), str(tmp_path)
    )
    expected = Counter({"0": "bad_price", "1": "kept"}[price] for price in prices)
    assert read_counts(spark, str(tmp_path)) == expected


@pytest.mark.parametrize("multiline", [False, True])
def test_valid_files_are_read_once_despite_corrupt_file(spark, tmp_path, multiline):
    content = "\n".join(LINES)
    datasets = {
        name: write_files(tmp_path / name, one=content) for name in ("may", "bad")
    }
    (tmp_path / "bad" / "half.csv.gz").write_bytes(
        gzip.compress(content.encode())[:-999]
    )
    datasets["may again"], datasets["packed"] = datasets["may"], str(
        tmp_path / "packed"
    )
    lines_df = make_df(spark, [(line,) for line in LINES], "line string").coalesce(1)
    lines_df.write.text(datasets["packed"], compression="deflate")

    output_dir = tmp_path / "out"
    with measured_stages(spark) as stages:
        report_df = write_dataset_reports(
            spark, MODEL_STATS, datasets, str(output_dir), None, multiline
        )
    assert count_scanned_lines(spark, stages) == 2 * len(LINES)
    valid_labels = ["may", "may again", "packed"]
    assert rows(report_df["dataset", "listing_count"]) == [
        (label, EXPECTED_VALID_COUNT) for label in valid_labels
    ]
    skipped = (
        spark.read.parquet(str(output_dir / "status")).where("status != 'ok'").collect()
    )
    assert [(row.dataset, "half.csv.gz" in row.read_error) for row in skipped] == [
        ("bad", True)
    ]
    rejected = rows(spark.read.parquet(str(output_dir / "rejected")))
    assert [row[2:] for row in rejected] == EXPECTED_REJECTED_ROWS * 2
