"""Test loading arbitrary CSVs as typed tables. The unusual headers and corrupt file are synthetic."""

from forecourt.functions.csv_types import deduplicate_column_names
from forecourt.plans.exports.typed_tables import (
    load_folders,
    read_tables,
    values_by_type,
)
from tests.support import rows, write_files


def test_infers_schema_across_files_and_reports_type_mismatches(spark, tmp_path):
    first_csv = (
        "n,big,x,flag,text\n1,1,1, TRUE ,1\n -2\xa0,2147483648,2.5e1,false, NULL \n"
    )
    second_csv = 'text,extra,n\n"a, ""b""",,3\n7,,1.5,surplus\nshort\n"cut\n'
    ragged_csv = "flag,x,big,unused\nyes, ,9223372036854775808\n"
    input_dir = write_files(tmp_path / "in", a=first_csv, b=second_csv, c=ragged_csv)
    load_folders(spark, {"10%": input_dir, "a/b": input_dir}, str(tmp_path / "out"))

    tables = read_tables(spark, str(tmp_path / "out"))
    assert list(tables) == ["10%", "a/b"] and rows(tables["10%"]) == rows(tables["a/b"])
    expected_types = {
        "n": "int",
        "big": "bigint",
        "x": "double",
        "flag": "boolean",
        "text": "string",
    }
    assert (expected_types | {"extra": "string"}).items() < dict(
        tables["10%"].dtypes
    ).items()
    actual = rows(
        tables["10%"].select("file_id", "line_no", *expected_types, "unfit_columns")
    )
    assert [(file_id[-5], *values) for file_id, *values in actual] == [
        ("a", 2, 1, 1, 1.0, True, "1", []),
        ("a", 3, -2, 2**31, 25.0, False, " NULL ", []),
        ("b", 2, 3, None, None, None, 'a, "b"', []),
        ("b", 3, None, None, None, None, "7", ["n"]),
        ("b", 4, None, None, None, None, "short", []),
        ("c", 2, None, None, None, None, None, ["big", "flag", "x"]),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert rows(rejected_df["line_no", "line", "reject_reason"]) == [
        (5, '"cut', "ill_formed")
    ]


def test_accepts_any_header_and_leaves_no_table_for_invalid_datasets(spark, tmp_path):
    header = 'Price,price,a.b,"c`d, e",line_no,,price, 5 '
    input_dir = write_files(tmp_path / "odd", one=f"{header}\n1,2,3,4,5,6,7,8")
    output_dir = str(tmp_path / "out")
    load_folders(spark, {"odd": input_dir, "missing": input_dir}, output_dir)

    datasets = {"odd": input_dir, "missing": str(tmp_path / "gone")}
    datasets |= {
        name: write_files(tmp_path / name, one="a") for name in ("empty", "unreadable")
    }
    (tmp_path / "unreadable" / "two.csv.gz").write_bytes(b"not gzip")
    statuses = dict(
        load_folders(spark, datasets, output_dir)["dataset", "status"].collect()
    )
    assert statuses == {label: label for label in datasets} | {"odd": "ok"}

    (typed_df,) = read_tables(spark, output_dir).values()
    assert typed_df.columns[:6] == [
        "Price",
        "price_2",
        "a.b",
        "c`d, e",
        "line_no_2",
        "5",
    ]
    assert values_by_type(typed_df).first()[1:] == (
        2,
        [8, 1, 3, 4, 5, 2],
        [],
        [],
        [],
        [],
        [],
    )


def test_suffixed_column_names_avoid_collisions():
    assert deduplicate_column_names(["a", "A", "a_2", "a"]) == {
        "a": "a",
        "A": "A_3",
        "a_2": "a_2",
    }
