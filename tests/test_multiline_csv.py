"""Tests for reading multiline CSV across input splits, checked against Python's csv module.

All dumps, including the malformed ones, are synthetic.
"""

import csv
import gzip
import io
import random
import re

import pytest

from forecourt.plans.exports.dumps import ingest_dump
from forecourt.sources.quoted_lines import join_quoted_lines
from forecourt.sources.text_files import read_part_files
from tests.support import make_df, measured_stages, rows, get_text_scan_stages

FRAGMENTS = [
    "a",
    "é😀",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\\",
    " ",
    "\nlisting_id,a,b\n",
    "\n7,x,y\n",
]
FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^",\n]*)'


def generate_random_csv(seed: int, size: int, line_end: str = "\n") -> str:
    rng, buffer = random.Random(seed), io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(["listing_id", "a", "b"])
    for listing_id in range(size):
        fields = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(5))) for _ in "ab"]
        writer.writerow([listing_id, *fields])
    writer.writerow([size, "a field over many splits\n" * 300, ""])
    return buffer.getvalue()


def parse_with_csv_module(dump: str) -> list[tuple]:
    reader, records, line_no = csv.reader(io.StringIO(dump, newline="\n")), [], 1
    for fields in reader:
        records.append((line_no, *fields))
        line_no = reader.line_num + 1
    return [
        (line_no, int(key), a or None, b or None) for line_no, key, a, b in records[1:]
    ]


def split_records_sequentially(content: str) -> list[tuple[int, str]]:
    matches = re.finditer(
        rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*\r?|[^\n]*)\n", content
    )
    return [(content.count("\n", 0, match.start()) + 1, match[1]) for match in matches]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parallel_read_of_single_file_matches_csv_module(
    spark, tmp_path, setting, line_end
):
    dump = generate_random_csv(1, 1_500, line_end)
    (tmp_path / "dump.csv").write_bytes(dump.encode())
    setting("spark.sql.files.minPartitionNum", "24")
    setting("spark.sql.files.openCostInBytes", "2000")
    with measured_stages(spark) as stages:
        result_df = ingest_dump(
            spark, str(tmp_path / "dump.csv"), str(tmp_path / "out")
        )
    assert rows(result_df) == parse_with_csv_module(dump)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
    ]
    (scan,) = get_text_scan_stages(spark, stages)
    assert scan.numTasks() >= 20 and scan.inputRecords() == dump.count("\n")


def test_reads_part_files_split_inside_records_quotes_and_characters(spark, tmp_path):
    dump = generate_random_csv(2, 150) + '999,"\N{BYTE ORDER MARK}é""\r\n",end'
    data = dump.encode()
    last = dump.encode().rindex(b"999,")
    offsets = [
        0,
        *sorted(random.Random(2).sample(range(last), 40)),
        last,
        *range(last, len(data)),
    ]
    # Make one part file start with the byte order mark and end midway through the next character.
    offsets = [offset for offset in offsets if not last + 5 < offset < last + 9]
    (parts_dir := tmp_path / "pieces").mkdir()
    for i, (start, stop) in enumerate(zip(offsets, [*offsets[1:], len(data)])):
        (parts_dir / f"dump.csv.{i}").write_bytes(data[start:stop])
    assert rows(
        ingest_dump(spark, str(parts_dir), str(tmp_path / "out"))
    ) == parse_with_csv_module(dump)


def test_compressed_dump_must_be_single_file(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"one\ntwo"))
    assert rows(read_part_files(spark, str(tmp_path))["line_no", "line"]) == [
        (1, "one"),
        (2, "two"),
    ]
    (tmp_path / "b.gz").write_bytes(gzip.compress(b" and a half\n"))
    with pytest.raises(ValueError, match="compressed"):
        read_part_files(spark, str(tmp_path))


@pytest.mark.parametrize("block_lines", [1, 3, 1_000])
def test_record_boundaries_match_sequential_parser(spark, block_lines):
    rng = random.Random(block_lines)
    fragments = ['"', '"', ",", "\n", "\n", "a", "\r\n", '"\n']
    files = [
        "".join(rng.choices(fragments, k=rng.randrange(90))) + "\n" for _ in range(400)
    ]
    lines = [
        ("in", file_id, line_no, line)
        for file_id, content in enumerate(files)
        for line_no, line in enumerate(content.split("\n")[:-1], 1)
    ]
    expected = [
        ("in", file_id, *record)
        for file_id, content in enumerate(files)
        for record in split_records_sequentially(content)
    ]
    records_df, headers_df = join_quoted_lines(
        make_df(spark, lines, "export_lines"), block_lines
    )
    assert rows(records_df) == expected
    assert rows(headers_df) == [record for record in expected if record[2] == 1]
    assert len(expected) < 0.9 * len(lines)


def test_rejects_only_malformed_lines_and_preserves_table_on_failed_load(
    spark, tmp_path
):
    lines = ['listing_id,"two', 'lines",line_no', '1,5" screen,', '2,"cut', "3,whole,"]
    lines += ['4,"x', 'y",', "", "five,,", "6,,,surplus", "7", '8,"never closed']
    source = tmp_path / "dump.csv"
    output = tmp_path / "out"
    source.write_text("\N{BYTE ORDER MARK}" + "\n".join(lines))
    result_df = ingest_dump(spark, str(source), str(output))
    source.write_text("")
    with pytest.raises(ValueError, match="header"):
        ingest_dump(spark, str(source), str(output))

    assert result_df.columns == ["line_no", "listing_id", "two\nlines", "line_no_2"]
    assert rows(result_df) == [
        (5, 3, "whole", None),
        (6, 4, "x\ny", None),
        (11, 7, None, None),
    ]
    assert rows(spark.read.parquet(str(output / "rejected"))) == [
        (3, lines[2], "ill_formed"),
        (4, lines[3], "ill_formed"),
        (9, lines[8], "unfit_value"),
        (10, lines[9], "surplus_fields"),
        (12, lines[11], "ill_formed"),
    ]


def test_text_is_shuffled_once_when_multiline_records_exceed_broadcast_threshold(
    spark, tmp_path, setting
):
    rng, count = random.Random(3), 6_000
    records = [f'{i},"a\nb"\n{i},{rng.randbytes(500).hex()}' for i in range(count)]
    (tmp_path / "dump.csv").write_text(dump := "\n".join(["listing_id,text", *records]))
    setting("spark.sql.autoBroadcastJoinThreshold", "20k")
    with measured_stages(spark) as stages:
        result_df = ingest_dump(
            spark, str(tmp_path / "dump.csv"), str(tmp_path / "out")
        )
    assert result_df.count() == 2 * count
    assert 0.8 < sum(stage.shuffleWriteBytes() for stage in stages) / len(dump) < 1.4
