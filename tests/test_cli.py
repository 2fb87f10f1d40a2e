"""End-to-end CLI tests that read and write real files."""

import pytest

from forecourt import cli
from forecourt.catalog import all_queries
from forecourt.streaming.batches import read_appended_batches
from tests.support import (
    DEFAULT_LISTING,
    rows,
    run_cases_concurrently,
    read_output_lines,
    write_files,
)

# One command per job that no other test runs through the CLI.
COMMANDS = [
    *[
        f"{job} --input LISTINGS"
        for job in cli.PLAIN_JOBS
        if not job.startswith("ingest")
    ],
    "ingest --input DATA/export_lines.parquet",
    "restore --input DATA",
    "query city_rule_audit --input DATA",
    "scale --percent 50 --input LISTINGS",
    "merge-stats --batch may --input LISTINGS",
    "merge-changes --batch may --dump LISTINGS --input DATA/listing_changes.parquet",
    "stream deal_alerts --listings LISTINGS --input DATA/listing_changes.parquet",
]
UPLOAD_CSV = f"{','.join(DEFAULT_LISTING)}\n{','.join(DEFAULT_LISTING.values())}\n"


@pytest.fixture(scope="module", autouse=True)
def shared_session(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda: spark)
        yield


@pytest.fixture(scope="module")
def runs(data_root, tmp_path_factory):
    outputs = {command: tmp_path_factory.mktemp("output") for command in COMMANDS}

    def run_command(command):
        tokens = command.replace("LISTINGS", "DATA/listings.parquet").split()
        args = [token.replace("DATA", str(data_root / "sf0.001")) for token in tokens]
        return cli.main([*args, "--output", str(outputs[command])]), outputs[command]

    return run_cases_concurrently(run_command, COMMANDS)


@pytest.mark.parametrize("command", COMMANDS)
def test_command_writes_output(runs, command):
    exit_code, output = runs[command].result()
    assert exit_code == 0 and any(output.rglob("part-*"))


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries()) and all(descriptions.values())


def test_report_writes_text_from_csv_with_profile_override(tmp_path, caplog):
    content = 'year,price,model_name,make_name\n2020,"$2,000,000",X,Y'
    source = write_files(tmp_path / "in", one=content)
    output = tmp_path / "out"
    command = [
        "report",
        "model_stats",
        "--input",
        source,
        "--output",
        str(output),
        "--text",
    ]
    assert cli.main(command) == 1
    assert "lacks these columns: horsepower, engine_displacement" in caplog.text
    assert cli.main([*command, "--profile", "stats_uncapped"]) == 0
    assert read_output_lines(output / "text") == [
        "Y X | count=1 | min=2000000.0 | max=2000000.0 | avg=2000000.0 | years=[2020]"
    ]


def test_labelled_datasets_are_checked_and_reported(tmp_path, capsys):
    source = write_files(tmp_path / "in", one=UPLOAD_CSV)
    dataset_args = [
        "--dataset",
        f"may={source}",
        "--dataset",
        f"june={tmp_path / 'gone'}",
    ]
    assert cli.main(["check", *dataset_args]) == 0
    assert "|june|missing|" in capsys.readouterr().out.replace(" ", "")
    assert (
        cli.main(
            [
                "datasets",
                "model_stats",
                *dataset_args,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert [partition.name for partition in tmp_path.glob("out/report/dataset=*")] == [
        "dataset=may"
    ]


def test_sql_reads_multiline_csv(tmp_path, capsys):
    source = write_files(tmp_path, one=UPLOAD_CSV.replace("clean car", '"clean\ncar"'))
    statement = "SELECT price_band || length(description) FROM cars"
    assert cli.main(["sql", statement, "--input", source, "--multiline"]) == 0
    assert "low9" in capsys.readouterr().out


def test_ingest_dump_and_load_read_multiline_csv(spark, tmp_path):
    source = write_files(
        tmp_path / "in", one=UPLOAD_CSV.replace("clean car", '"clean\ncar"')
    )
    output_args = ["--output", str(tmp_path / "out")]
    assert cli.main(["ingest-dump", "--input", f"{source}/one.csv", *output_args]) == 0
    assert (
        cli.main(["load", "--dataset", f"may={source}", "--multiline", *output_args])
        == 0
    )
    for table, year in {"records": "2020", "tables/dataset=may": 2020}.items():
        output_df = spark.read.parquet(str(tmp_path / "out" / table))
        assert rows(output_df["line_no", "year", "description"]) == [
            (2, year, "clean\ncar")
        ]


def test_dealer_files_are_loaded_incrementally_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    output = tmp_path / "out"
    for name in ("monday", "tuesday"):
        write_files(landing_dir, **{name: UPLOAD_CSV})
        assert (
            cli.main(
                ["dealer-files", "--input", str(landing_dir), "--output", str(output)]
            )
            == 0
        )
    loaded = rows(
        read_appended_batches(spark, str(output / "listings"))["upload_id", "price"]
    )
    assert [(path.rpartition("/")[2], price) for path, price in loaded] == [
        ("monday.csv", 10000),
        ("tuesday.csv", 10000),
    ]
