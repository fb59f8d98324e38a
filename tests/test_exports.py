"""Tests for reading, validating and writing CSV. All malformed lines here are synthetic."""

import datetime
import logging
import math
import random

import pytest

from riskframe.operators.parsing import ExportLayout, parse_lines
from riskframe.plans.ingest import ingest_exports, layout_from_header
from riskframe.queries.shared_sql import VALIDATED_LINES
from riskframe.sources.csv_files import csv_scan, csv_sink, read_csv_table
from riskframe.sources.exports import numbered_lines, read_exports, stream_exports
from riskframe.streaming.ingest import ExportIngest
from tests import datasets
from tests.datasets import HEADER, line
from tests.helpers import assert_same_rows, frame, run_sql, setting

SWAPPED_HEADER = HEADER.replace("Time,V1,", "V1,Time,")


def classify_lines(spark, texts, *layout):
    rows = [(i, "a.csv", i + 2, text) for i, text in enumerate(texts)]
    parsed = parse_lines(frame(spark, "txn_csv", rows), *layout)
    return dict(parsed.select("line_text", "verdict").collect())


def test_first_matching_validation_rule_takes_precedence(spark):
    expected = {
        line(' "+1." ', ".5e-3", '"1"\r'): "ok",
        line(second='""'): "incomplete",
        line(label=""): "incomplete",
        line(second="", label="2"): "bad_label",
        line(label="1.0"): "bad_label",
        line(second="1e999", label="yes"): "bad_number",
        line(second="NaN"): "bad_number",
        line(second="1 2"): "bad_number",
        HEADER: "bad_number",
        line() + ",": "field_count",
        line() * 400: "field_count",
        ' ""\r': "blank",
    }
    assert classify_lines(spark, expected) == expected


def test_fuzzed_lines_match_per_field_sql_validation(spark, tmp_path):
    rng = random.Random(1)

    def random_field():
        return "".join(rng.choices('0011199..eE+- "\r,x\t', k=rng.randrange(6)))

    texts = (
        line(random_field(), "1", rng.choice(["1", random_field()]))
        for _ in range(5000)
    )
    rows = [(i, "a.csv", i + 2, text) for i, text in enumerate(texts)]
    data_dir = datasets.write_data_dir(tmp_path, {"txn_csv": rows})
    assert_same_rows(
        parse_lines(frame(spark, "txn_csv", rows)).select("line_id", "verdict"),
        run_sql(f"SELECT line_id, verdict FROM {VALIDATED_LINES}", data_dir),
    )


def test_label_column_can_be_in_any_position(spark):
    layout = ExportLayout(("a", "y", "b"), ("a", "y", "b"), label="y")
    expected = {
        "1,0,2": "ok",
        "1,,2": "incomplete",
        "1,2,0": "bad_label",
        "1,0,1e999": "bad_number",
    }
    assert classify_lines(spark, expected, layout) == expected


def test_line_numbers_are_consistent_across_file_splits(spark, tmp_path):
    files = {
        "a.csv": [f"line {n}\r" if n % 7 else "" for n in range(1, 3001)],
        "b.csv": ["only"],
    }
    for name, texts in files.items():
        (tmp_path / name).write_bytes("\n".join(texts).encode())

    def read_lines():
        with numbered_lines(read_exports(spark, str(tmp_path))) as lines:
            return sorted(lines.collect())

    unsplit_rows = read_lines()
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        split_rows = read_lines()

    assert split_rows == unsplit_rows
    assert len({row.line_id for row in split_rows}) == 3001
    assert sorted(row[1:] for row in split_rows) == [
        (name, *numbered)
        for name, texts in files.items()
        for numbered in enumerate(texts, start=1)
    ]


def test_ingest_accounts_for_every_line_and_is_idempotent(spark, awkward_dir, tmp_path):
    source = f"{awkward_dir}/txn_csv.parquet"
    data_lines = spark.read.parquet(source).filter("line_no > 1")
    for complete_only in (False, True):
        exports = ingest_exports(
            spark, source, str(tmp_path), complete_only=complete_only
        )
        valid_df = exports.complete() if complete_only else exports.well_formed()
        quarantined_df = exports.quarantine().drop("verdict")

        assert exports.lines.count() == spark.read.parquet(source).count()
        assert valid_df.count() + quarantined_df.count() == data_lines.count()
        assert_same_rows(
            quarantined_df, data_lines.join(valid_df, "line_id", "left_anti")
        )


def test_csv_scan_infers_schema_for_clean_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"Time","Amount","Class"\n1,2.5,"0"\n')
    df = csv_scan(spark, str(tmp_path))
    assert df.dtypes == [("Time", "int"), ("Amount", "double"), ("Class", "int")]


def test_infers_layout_from_header(spark, tmp_path):
    source = tmp_path / "other.csv"
    source.write_bytes(
        '\ufeff"Risk","unit.price","order no"\r\n1,2.5,3\r\n0,x,4\r\n'.encode()
    )
    layout = layout_from_header(spark, str(source), label="Risk")
    exports = ingest_exports(spark, str(source), str(tmp_path / "lines"), layout)

    assert layout.columns == ("is_fraud", "x1_unit_price", "x2_order_no")
    assert [row[1:] for row in exports.well_formed().collect()] == [(1, 2.5, 3.0)]
    assert exports.verdict_counts() == {"header": 1, "ok": 1, "bad_number": 1}


def ingest_in_one_go(spark, source, target):
    return ingest_exports(spark, source, target)


def ingest_as_a_stream(spark, source, target):
    job = ExportIngest(spark, target)
    job.catch_up(stream_exports(spark, source, files_per_batch=3))
    return job.exports()


def write_files(folder, files):
    for name, texts in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("\n".join(texts))


@pytest.mark.parametrize("ingest", [ingest_in_one_go, ingest_as_a_stream])
def test_mismatched_headers_are_mapped_by_name_or_quarantined(spark, tmp_path, ingest):
    incompatible_files = {
        "renamed.csv": [HEADER.replace("Amount", "Fee"), line("5", "6")],
        "headerless.csv": [line("7", "8"), line("9", "10")],
    }
    compatible_files = {
        "plain.csv": [HEADER, line("1", "2")],
        "swapped.csv": [SWAPPED_HEADER, line("4", "3"), "4,3"],
    }
    write_files(tmp_path / "in", incompatible_files | compatible_files)
    exports = ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    assert sorted(exports.well_formed().select("time_s", "v1").collect()) == [
        (1, 2),
        (3, 4),
    ]
    incompatible_rows = [
        (name, line_no, text, "foreign_header")
        for name, texts in sorted(incompatible_files.items())
        for line_no, text in enumerate(texts, start=1)
    ]
    assert sorted(row[1:] for row in exports.quarantine().collect()) == [
        *incompatible_rows,
        ("swapped.csv", 3, "4,3", "field_count"),
    ]


def test_logs_warning_for_unexpected_columns(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text(f"{HEADER},Fee\n{line()},1\n")
    with caplog.at_level(logging.WARNING):
        ingest_exports(spark, str(tmp_path / "a.csv"), str(tmp_path / "lines"))
    assert "2 lines of files with other columns than expected" in caplog.text


def test_header_mapping_persists_across_micro_batches(spark, tmp_path):
    source = tmp_path / "lines.parquet"
    for i, text in enumerate([SWAPPED_HEADER, line("4", "3")], start=1):
        datasets.write_table(source / f"{i}.parquet", "txn_csv", [(i, "a", i, text)])
        exports = ingest_as_a_stream(spark, str(source), f"{tmp_path}/out")
    assert exports.well_formed().select("time_s", "v1").collect() == [(3, 4)]


@pytest.mark.parametrize("pattern", ["", "/*/export.csv"])
@pytest.mark.parametrize("ingest", [ingest_in_one_go, ingest_as_a_stream])
def test_same_file_name_in_different_directories_does_not_collide(
    spark, tmp_path, ingest, pattern
):
    names = ["day 1/export.csv", "day+2/export.csv"]
    write_files(tmp_path / "in box", dict.fromkeys(names, [HEADER, line()]))
    lines = ingest(
        spark, f"{tmp_path}/in box{pattern}", f"{tmp_path}/out"
    ).lines.collect()
    assert len({row.line_id for row in lines}) == 4
    assert sorted({row.file_name for row in lines}) == names


def test_layout_inference_considers_all_headers(spark, tmp_path):
    write_files(
        tmp_path, {"a.csv": ["y,x", "1,2"], "b.csv": ["x,y", "2,1"], "c.csv": ["x,y"]}
    )
    assert layout_from_header(spark, str(tmp_path), label="y").headers == ("x", "y")
    write_files(tmp_path, {"d.csv": ["z,y", "2,1"]})
    with pytest.raises(ValueError, match="d.csv names other columns than b.csv"):
        layout_from_header(spark, str(tmp_path), label="y")


def test_export_without_string_columns_is_splittable(spark, tmp_path):
    csv_sink(spark.range(5000).coalesce(1), str(tmp_path))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        df = read_csv_table(spark, str(tmp_path), "id bigint")
        assert df.rdd.getNumPartitions() > 5 and df.count() == 5000


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    schema = "id bigint, at timestamp_ntz, value double, note string"
    rows = [
        (
            2**63 - 1,
            datetime.datetime(2025, 3, 9, 2, 30, 0, 1),
            0.1 + 0.2,
            ' a,"b"\n\\ ',
        ),
        (-1, datetime.datetime(1, 1, 1), -math.inf, "geprüft"),
        (0, None, math.nan, ""),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(rows * 2, schema)
    csv_sink(df.union(df), str(tmp_path))
    csv_sink(df, str(tmp_path))
    assert_same_rows(read_csv_table(spark, str(tmp_path), schema), df)


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            csv_sink(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_rejects_partially_written_export(spark, tmp_path):
    (tmp_path / "part-00000.csv").write_text("id\n1\n")
    with pytest.raises(FileNotFoundError):
        read_csv_table(spark, str(tmp_path), "id bigint")
