"""Tests for the report variants, using inputs small enough to verify by hand."""

import pytest

from forecourt.plans import reports
from forecourt.plans.reports import write_report
from forecourt.sources.listings import MissingColumnsError
from tests.support import (
    make_df,
    listing,
    rows,
    run_cases_concurrently,
    read_output_lines,
)

BAND_LISTINGS = [
    listing(city=city, price=price, daysonmarket=days, description=text)
    for city, price, days, text in [
        ("Reno", "19999.99", "10", "The car, the CAR and a V6"),
        ("Reno", "5000", None, "clean car"),
        ("Reno", "20000", "30", "!!!"),
        ("Reno", "50000", "50", "!!!"),
        ("Reno", "50000.01", "7", "zeta beta alpha gamma"),
        ("St. Louis", "10000", "5", "nice truck"),
    ]
]

# B's horsepower is exactly 10% above A's mean. C is within D's tolerance, but not vice versa.
# E has no neighbours, and F and G tie on horsepower. A has a lower mean than C but a higher max.
ENGINE_LISTINGS = [
    listing(
        model_name=name,
        horsepower=str(power),
        engine_displacement=str(size),
        price=str(price),
    )
    for name, power, size, price in [
        ("A", 60, 2000, 10000),
        ("A", 140, 2000, 20000),
        ("B", 110, 2000, 30000),
        ("C", 120, 2100, 40000),
        ("C", 120, 2100, 40000),
        ("C", 120, 2100, 43000),
        ("D", 133, 2100, 50000),
        ("E", 400, 6000, 90000),
        ("F", 250, 3500, 60000),
        ("G", 250, 3500, 70000),
    ]
]

EXPECTED_BAND_LINES = {
    "price_band_report": [
        "Reno | 2020 | high | num=1 | avg_days=7.0 | top3=['alpha', 'beta', 'gamma']",
        "Reno | 2020 | low | num=2 | avg_days=4.5 | top3=['a', 'car', 'the']",
    ],
    "price_band_content_words": [
        "Reno | 2020 | high | num=1 | avg_days=7.0 | top3=['alpha', 'beta', 'gamma']",
        "Reno | 2020 | low | num=2 | avg_days=5.0 | top3=['car', 'clean']",
        "St. Louis | 2020 | low | num=1 | avg_days=5.0 | top3=['nice', 'truck']",
    ],
    "price_band_alpha_words": [
        "Reno | 2020 | high | num=1 | avg_days=7.0 | top3=['alpha', 'beta', 'gamma']",
        "Reno | 2020 | low | num=2 | avg_days=5.0 | top3=['car', 'the', 'and']",
        "Reno | 2020 | medium | num=2 | avg_days=40.0 | top3=[]",
    ],
    "model_stats": [
        "Ford Focus | count=6 | min=5000.0 | max=50000.01 | avg=25833.33 | years=[2020]"
    ],
}

# Each group is encoded as: name, members, mean price, most powerful member.
EXPECTED_GROUPS = {
    "similar_groups_forward": (
        "A AB 22500 B; B BC 35500 C; C C 41000 C; D D 50000 D; E E 90000 E; F FG 65000 F; "
        "G G 70000 G"
    ),
    "similar_groups_closed": (
        "A AB 22500 B; A ABC 28666.67 C; B BC 35500 C; D D 50000 D; E E 90000 E; F FG 65000 F"
    ),
    "similar_neighbours_by_listing": (
        "A B 30000 B; B AC 30600 A; C B 30000 B; F G 70000 G; G F 60000 F"
    ),
    "similar_neighbours_by_model": (
        "A B 30000 B; B AC 28000 C; C B 30000 B; F G 70000 G; G F 60000 F"
    ),
    "similar_components": "A ABCD 34000 D; F FG 65000 F",
    "similar_components_without_links": "A ABCD 34000 D; F FG 65000 F",
}


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Write each report variant over stale output and return futures of the output directories."""
    root = tmp_path_factory.mktemp("reports")

    def write(name):
        for folder in ("report", "text", "rejected"):
            (root / name / folder).mkdir(parents=True)
            (root / name / folder / "part-stale").write_text("stale")
        raw_df = make_df(
            spark, ENGINE_LISTINGS if name in EXPECTED_GROUPS else BAND_LISTINGS
        )
        report = reports.REPORTS[name]
        write_report(
            spark, report, raw_df, str(root / name), as_text=True, keep_rejected=True
        )
        return root / name

    return run_cases_concurrently(write, [*EXPECTED_BAND_LINES, *EXPECTED_GROUPS])


@pytest.mark.parametrize("name", EXPECTED_BAND_LINES)
def test_report_lines(outputs, name):
    assert (
        sorted(read_output_lines(outputs[name].result() / "text"))
        == EXPECTED_BAND_LINES[name]
    )


@pytest.mark.parametrize("name", EXPECTED_GROUPS)
def test_engine_groups(outputs, name):
    expected = [
        f"{label} | members={list(members)} | avg_price={float(price)} | top_power_model={top}"
        for label, members, price, top in map(
            str.split, EXPECTED_GROUPS[name].split("; ")
        )
    ]
    assert read_output_lines(outputs[name].result() / "text") == expected


def test_intermediate_tables_and_rejected_rows_are_stored(spark, outputs):
    links_df = spark.read.parquet(str(outputs["similar_components"].result() / "links"))
    assert (
        " ".join(src + dst for src, dst, *_ in rows(links_df))
        == "AB BA BC CB CD DC FG GF"
    )
    rejected_df = spark.read.parquet(
        str(outputs["price_band_alpha_words"].result() / "rejected")
    )
    assert rows(rejected_df["city", "reject_reason"]) == [("St. Louis", "bad_city")]


@pytest.mark.parametrize(
    ("price", "cause"),
    [
        ("free", "no row survives validation"),
        ("1", "no two models have similar engines"),
    ],
)
def test_empty_report_logs_cause(spark, tmp_path, caplog, price, cause):
    raw_df = make_df(spark, [listing(price=price)])
    assert write_report(
        spark, reports.NEIGHBOURS_BY_LISTING, raw_df, str(tmp_path)
    ).isEmpty()
    assert cause in caplog.text


def test_missing_columns_raise_before_writing_output(spark, tmp_path):
    raw_df = make_df(spark, [listing()]).drop("city", "description")
    with pytest.raises(MissingColumnsError, match="city, description"):
        write_report(spark, reports.CONTENT_WORD_BANDS, raw_df, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
