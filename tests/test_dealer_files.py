"""Compare dealer files read in input splits with the same files read as whole-file strings.

The malformed files are synthetic.
"""

import gzip
import re

import pytest

from forecourt.plans.exports.uploads import scan_dealer_files
from forecourt.sources.csv_lines import CsvLines
from forecourt.streaming import upload_feed
from forecourt.streaming.batches import (
    read_appended_batches,
    stream_lines,
    stream_table,
)
from tests.support import (
    DEFAULT_LISTING,
    make_df,
    measured_stages,
    read_records,
    rows,
    stop,
    get_text_scan_stages,
    write_files,
    write_tables,
)
from tests.test_multiline_csv import parse_with_csv_module, generate_random_csv

HEADER = ",".join(DEFAULT_LISTING)
RECORD = ",".join(DEFAULT_LISTING.values())
RECORD_PREFIX = RECORD.rpartition(",")[0]
EDGE_CASE_FILES = [
    "\n",
    f"\n{HEADER}\n{RECORD}\n",
    f"{HEADER}\r\n\r\n{HEADER}\n",
    f'{HEADER},"two\nlines"\r\n{RECORD},x\r\n{RECORD},x,y',
    f'{HEADER}\n{RECORD_PREFIX},"\n{HEADER}\n\n""é""\r\n"\n{RECORD}\n',
    f'"{HEADER}\n{RECORD}\n',
    f'{HEADER}\r\n{RECORD}\r\n{RECORD_PREFIX},"cut\r\n\r\n',
    f'{HEADER}\n{RECORD_PREFIX},17" wheels\n{RECORD}',
]


@pytest.fixture(scope="module")
def contents(data_root) -> dict[int, str]:
    sample_contents = [
        upload["content"]
        for upload in read_records(data_root / "sf0.01", "dealer_uploads")
    ]
    return dict(enumerate([*EDGE_CASE_FILES, *filter(None, sample_contents)]))


@pytest.fixture
def small_splits(setting):
    setting("spark.sql.files.minPartitionNum", "12")
    setting("spark.sql.files.openCostInBytes", "500")


def make_uploads_df(spark, contents):
    return make_df(spark, contents.items(), "upload_id bigint, content string")


def write_upload_files(folder, contents) -> str:
    return write_files(
        folder, **{str(upload_id): text for upload_id, text in contents.items()}
    )


def collect_with_upload_ids(df) -> list[tuple]:
    """Collect sorted rows, normalizing the first column (upload ID or file path) to the ID."""
    normalized = [
        (re.findall(r"\d+", str(id_or_path))[-1], *rest)
        for id_or_path, *rest in df.collect()
    ]
    return sorted(normalized, key=repr)


def test_folder_and_table_give_same_records_and_skip_reasons(spark, tmp_path, contents):
    contents = {**contents, 9_999: ""}
    results = []
    for source in (
        make_uploads_df(spark, contents),
        write_upload_files(tmp_path / "in", contents),
    ):
        records_df = scan_dealer_files(
            spark, source, skipped_dir := str(tmp_path / "skipped")
        )
        results.append(
            [
                collect_with_upload_ids(records_df),
                collect_with_upload_ids(spark.read.parquet(skipped_dir)),
            ]
        )
    assert results[0] == results[1] and results[0][0]
    assert {reason for _, reason, _ in results[1][1]} == {
        "ill_formed",
        "empty",
        "missing_columns",
    }


def test_large_file_is_split_and_rejected_if_last_record_is_malformed(
    spark, tmp_path, small_splits
):
    content = generate_random_csv(3, 1_500, "\r\n")
    folder = write_files(tmp_path / "in", good=content, cut=content + '7,"no end')
    with measured_stages(spark) as stages:
        records_df = scan_dealer_files(
            spark, folder, str(tmp_path / "out"), ["listing_id", "a", "b"]
        )
        records = sorted(
            (int(listing_id), a, b) for _, listing_id, a, b in records_df.collect()
        )
    assert records == [record[1:] for record in parse_with_csv_module(content)]
    ((path, reason, _),) = rows(spark.read.parquet(str(tmp_path / "out")))
    assert path.endswith("/cut.csv") and reason == "ill_formed"
    (scan,) = get_text_scan_stages(spark, stages)
    assert scan.numTasks() >= 10


def test_folder_and_table_give_same_parsed_lines(spark, tmp_path, contents):
    table_csv = CsvLines.from_uploads(make_uploads_df(spark, contents), "uploads")
    folder_csv = CsvLines.from_upload_folder(
        spark, write_upload_files(tmp_path, contents), "uploads"
    )
    columns = ["file_id", "folder", "line_no", "line", "line_kind", "price"]
    expected, actual = (
        collect_with_upload_ids(csv.parse(["price"])[columns])
        for csv in (table_csv, folder_csv)
    )
    # Splitting a whole-file string leaves a trailing empty element that is not a real line.
    assert [row for row in actual if row[3]] == [row for row in expected if row[3]]


def test_large_rejected_file_is_quarantined_line_by_line(spark, tmp_path):
    lines = ["a,b", *["1,2"] * 500, '3,"cut']
    (tmp_path / "large.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    csv = CsvLines.from_upload_folder(
        spark, str(tmp_path), "uploads", whole_bytes=1_000
    )
    expected = [(line_no, line, "ill_formed") for line_no, line in enumerate(lines, 1)]
    assert rows(csv.parse()["line_no", "line", "line_kind"]) == expected


def test_file_stream_recovers_from_failure_and_matches_table_stream(
    spark, tmp_path, monkeypatch, contents, small_splits
):
    large_body = "".join(f'{RECORD_PREFIX},"car\n{n}"\n' for n in range(2_000))
    contents = {**contents, 9_999: f"{HEADER}\n{large_body}"}
    landing_dir = write_upload_files(tmp_path / "in", contents)
    file_output = tmp_path / "a"
    table_output = tmp_path / "b"

    def run_file_stream():
        return upload_feed.keep_files_loaded(
            stream_lines(spark, landing_dir, 100), str(file_output)
        )

    def fail_on_uploads_append(df, location, batch, append=upload_feed.append_batch):
        (stop if location.endswith("uploads") else append)(df, location, batch)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stopped"):
        patch.setattr(upload_feed, "append_batch", fail_on_uploads_append)
        run_file_stream()
    run_file_stream()
    uploads = [
        {"upload_id": upload_id, "content": text}
        for upload_id, text in contents.items()
    ]
    tables_dir = write_tables(tmp_path / "tables", dealer_uploads=uploads)
    upload_feed.keep_uploads_loaded(
        stream_table(spark, tables_dir, "dealer_uploads"), str(table_output)
    )

    assert len(list(file_output.glob("uploads/batch=*"))) > 1
    for name in ("uploads", "quarantine", "listings"):
        actual_df, expected_df = (
            read_appended_batches(spark, str(output / name))
            for output in (file_output, table_output)
        )
        assert collect_with_upload_ids(
            actual_df.drop("line_no")
        ) == collect_with_upload_ids(expected_df.drop("record_no"))
    large_file_df = actual_df.where(actual_df.upload_id.endswith("9999.csv"))[
        "line_no", "description"
    ]
    assert rows(large_file_df) == [(2 + 2 * n, f"car\n{n}") for n in range(2_000)]
