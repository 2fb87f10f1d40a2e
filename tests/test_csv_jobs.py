"""Jobs give the same results from CSV with line breaks as from Parquet, and parse it only once."""

import csv

import pyarrow.parquet as pq
import pytest

from forecourt import cli
from forecourt.plans.exports.ingest import get_loaded_listings, get_quarantined_lines
from forecourt.plans.quality.versions import reconcile_reports
from forecourt.plans.upkeep.publishing import PUBLISHED, publish_reports
from forecourt.plans.upkeep.scaling import write_scaled_datasets
from forecourt.sources.listings import materialize_source, read_listings_with_malformed
from tests.support import (
    DEFAULT_LISTING,
    make_arrow_table,
    assert_same_rows,
    listing,
    measured_stages,
    rows,
    run_cases_concurrently,
    get_text_scan_stages,
    write_files,
)

# Each command, and the table under its output that is compared.
OUTPUT_PATHS_BY_JOB = {
    "publish": "price_band_report/report",
    "clean": "",
    "profiles": "",
    "word-counts": "",
    "learn-bands": "scores",
    "scale --percent 200": "size_percent=200",
    "merge-stats --batch may": "data",
}

# The third is made up to look like a record of its own.
DESCRIPTIONS = [
    "one line",
    'a "low"\r\nprice',
    "seen as\n7,,Kia,Rio,900,2020,90,1200\n\nsold",
]

HEADER = ",".join(DEFAULT_LISTING)
RECORD = ",".join(DEFAULT_LISTING.values())


@pytest.fixture(scope="module", autouse=True)
def shared_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        yield


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("inputs")
    listings = [
        listing(listing_id=n, price=str(4_000 * n), description=DESCRIPTIONS[n % 3])
        for n in range(20)
    ]
    table = make_arrow_table(listings, "listings")
    pq.write_table(table, folder / "listings.parquet")
    with open(folder / "listings.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [table.column_names, *map(dict.values, table.to_pylist())]
        )

    cases = [
        (command, kind)
        for command in OUTPUT_PATHS_BY_JOB
        for kind in ("csv", "parquet")
    ]
    outputs = {case: tmp_path_factory.mktemp("output") for case in cases}

    def run(case):
        command, kind = case
        locations = [
            "--input",
            str(folder / f"listings.{kind}"),
            "--output",
            str(outputs[case]),
        ]
        assert cli.main([*command.split(), *locations, "--multiline"]) == 0
        return spark.read.parquet(
            str(outputs[case] / OUTPUT_PATHS_BY_JOB[command])
        ).collect()

    return run_cases_concurrently(run, cases)


@pytest.mark.parametrize("command", OUTPUT_PATHS_BY_JOB)
def test_csv_with_line_breaks_gives_what_parquet_gives(results, command):
    from_csv, from_parquet = (
        results[command, kind].result() for kind in ("csv", "parquet")
    )
    assert from_csv
    assert_same_rows(from_csv, from_parquet)


def test_loaded_and_skipped_records_have_the_number_of_their_first_line(
    spark, tmp_path
):
    long = RECORD.replace("clean car", '"clean\n\ncar"')
    free = long.replace("10000", "free")
    source = write_files(tmp_path / "in", one="\n".join([HEADER, long, free, RECORD]))
    uploads = write_files(tmp_path / "uploads", one=f"{HEADER}\n{long}")
    ledger = str(tmp_path / "ledger")
    report = tmp_path / "report"
    given = ["--input", source, "--multiline", "--output"]
    assert cli.main(["ingest", *given, ledger]) == 0
    assert cli.main(["all-files", "--uploads", uploads, *given, str(report)]) == 0

    loaded = get_loaded_listings(spark, ledger)["line_no", "description"]
    assert rows(loaded) == [(2, "clean\n\ncar"), (8, "clean car")]
    assert rows(get_quarantined_lines(spark, ledger)["line_no", "line"]) == [(5, free)]
    assert rows(
        spark.read.parquet(str(report / "rejected"))["line_no", "raw_text"]
    ) == [(5, free)]


def test_jobs_with_several_results_scan_their_files_once(spark, tmp_path):
    lines = [
        HEADER,
        RECORD,
        'cut,"off',
        RECORD.replace("Focus", "Ka"),
        f"{RECORD},surplus",
    ]
    source = write_files(tmp_path / "in", one="\n".join(lines))

    def run(job, *options):
        with measured_stages(spark) as stages:
            found = job(spark, source, str(tmp_path / job.__name__), *options)
        assert [
            scan.inputRecords() for scan in get_text_scan_stages(spark, stages)
        ] == [len(lines)]
        return found

    assert rows(run(publish_reports)["report", "covered_count"]) == [
        *zip(PUBLISHED, [3, 3, 2])
    ]
    for name in PUBLISHED:
        rejected = spark.read.parquet(
            str(tmp_path / "publish_reports" / name / "rejected")
        )
        assert rows(rejected["line_no", "raw_text"]) == [(3, lines[2])]
    verdicts = run(reconcile_reports, {"model_stats": "model_stats_null_tokens"})
    assert rows(verdicts.select("status")) == [("different",), ("equal",)]
    assert (200, 3, 6) in rows(run(write_scaled_datasets, [100, 200, 200]))


def test_readers_of_one_parse_keep_their_own_rules(spark, tmp_path):
    lines = [
        "make_name,price,year",
        "Kia",
        "Kia,1",
        "Kia,1,2020",
        "Kia,1,2020,x",
        '"',
        "",
    ]
    source = write_files(tmp_path, one="\n".join(lines), two="price,city\n2,Reno")
    shared = materialize_source(spark, source, keep_text=True)
    for arity in ("any", "exact", "at_most", "enough"):
        readings = [
            read_listings_with_malformed(spark, own, ["price"], arity)
            for own in (shared, source)
        ]
        assert_same_rows(*[reading.drop("place").collect() for reading in readings])
