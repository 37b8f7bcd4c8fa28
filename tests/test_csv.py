"""CSV records against Python's own reader, with ranges much smaller than the files."""

import csv
import random

import pytest

from fillwise.plans import runs
from fillwise.sources.csv import csv_records, ends_open, read_feed_csv
from fillwise.sources.exports import ORDER_COLUMNS
from tests.builders import order_line

# Made-up fields with everything that can mislead a reader of single lines.
FIELDS = ["a", "", 'say "x"', "one, two", "line\nbreak", "\n", '"', '",\n"', "é漢字\r\nmore", 'x",', "   ", "tail\n\n\nend"]


@pytest.fixture
def small_ranges(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_match_pythons_reader_whatever_the_ranges(spark, tmp_path, small_ranges, end):
    draw = random.Random(3)
    expected = {}
    for name in ("a", "b", "c"):
        rows = [["x", "y", "z"]] + [[draw.choice(FIELDS) for _ in range(3)] for _ in range(draw.choice([0, 90, 150]))]
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=end).writerows(rows)
        with open(tmp_path / f"{name}.csv", newline="", encoding="utf-8") as file:
            for place, row in enumerate(list(csv.reader(file))[1:], start=1):
                expected[name, place] = [v or None for v in row]
    lines = read_feed_csv(spark, str(tmp_path), ("z", "x", "y")).collect()
    found = {(r.source_file[-5], r.position): [r.x, r.y, r.z] for r in lines}
    assert len(lines) == len(expected) and found == expected


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path, small_ranges):
    with open(tmp_path / "big.csv", "w", newline="") as file:
        csv.writer(file).writerows([["x"], *([f"row {i}\nnext"] for i in range(200))])
    assert csv_records(spark, str(tmp_path)).count() == 201
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5


def test_a_quote_inside_a_plain_field_opens_nothing():
    assert not ends_open('5" pipe,2', False)
    assert ends_open('1,"5', False) and not ends_open('5" pipe,2', True)
    assert ends_open('still ""open""', True) and not ends_open('closed",x', True)


def test_a_record_without_its_last_fields_is_judged_by_the_load_rules(spark, tmp_path):
    (tmp_path / "orders").mkdir()
    values = [order_line(order_id="5")[c] for c in ORDER_COLUMNS]
    with open(tmp_path / "orders/1.csv", "w", newline="") as file:
        csv.writer(file).writerows([ORDER_COLUMNS, values, values[:-1], [], values[:4], [*values, "one too many"]])
    (report,) = runs.load_csv_folders(spark, {"orders": str(tmp_path / "orders")}, str(tmp_path / "wh")).collect()
    assert (report.lines_read, report.lines_loaded, report.first_bad_line) == (4, 3, 3)
    loaded = runs.Warehouse(str(tmp_path / "wh")).raw(spark, "orders").collect()
    assert sorted(str(r.rep_id) for r in loaded) == sorted([values[-1], values[-1], "None"])


def test_lines_stay_where_they_are_read(spark, tmp_path):
    """Places of ranges and headers are small, so they go to the lines, however many lines there are."""
    draw = random.Random(4)
    with open(tmp_path / "big.csv", "w", newline="") as file:
        csv.writer(file).writerows([["x"], *([f"{draw.getrandbits(256):x}"] for _ in range(5000))])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        lines = read_feed_csv(spark, str(tmp_path), ("x",))
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
        assert lines.count() == 5000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
