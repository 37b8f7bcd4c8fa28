import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from fillwise.functions import (
    blank_to_null,
    date_format_label,
    keyword_flag,
    normalize_date,
    normalize_sku,
    parse_flag,
    strict_iso_date,
    strict_long,
    surrogate_key,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def results(spark, expr, values):
    """The result of ``expr`` for each of several texts, in one job."""
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", expr(F.col("v")).alias("r"))
    return {r.v: r.r for r in rows.collect()}


def test_every_day_reads_back_from_each_way_to_write_it(spark):
    expected = {}
    for days in range(0, 1500, 37):
        day = dt.date(2023, 12, 29) + dt.timedelta(days)
        y, m, d = day.year, day.month, day.day
        for text in (f"{y}-{m:02}-{d:02}", f"{y}-{m}-{d}", f"{m:02}/{d:02}/{y}", f"{m}/{d}/{y}"):
            expected[text] = day
    assert results(spark, normalize_date, expected) == expected


def test_no_date_comes_from_other_orders_impossible_days_or_text(spark):
    texts = ["31/12/2026", "31-12-2026", "2027-02-29", "6/31/2026", "2026-13-01", "7/8/26", "2026/07/08", "20260708",
             "20267-07-08", "July 8, 2026", "2026-07", "", None]
    assert results(spark, normalize_date, texts) == dict.fromkeys(texts)


def test_date_format_label(spark):
    assert one(spark, date_format_label, "1/2/2024") == "us"
    assert one(spark, date_format_label, "2024-01-02") == "iso"
    assert one(spark, date_format_label, "2024/01/02") is None


def test_strict_iso_date_fails_the_job_on_bad_text(spark):
    assert one(spark, strict_iso_date, "2025-1-9") == dt.date(2025, 1, 9)
    assert one(spark, strict_iso_date, None) is None
    with pytest.raises(Exception, match="not a YYYY-M-D date"):
        one(spark, strict_iso_date, "01/05/2025")


@pytest.mark.parametrize(
    "text,expected",
    [
        ("5", 5),
        ("+5", 5),
        ("-0", 0),
        (" 7\t", 7),
        ("007", 7),
        ("9223372036854775807", 9223372036854775807),
        ("9223372036854775808", None),
        ("1.0", None),
        ("2.0", None),
        ("1e3", None),
        ("1_000", None),
        ("0x10", None),
        ("ten", None),
        ("٣", None),
        ("", None),
        (None, None),
    ],
)
def test_strict_long(spark, text, expected):
    assert one(spark, strict_long, text) == expected


def test_blank_to_null_strips_unicode_space_and_separators(spark):
    assert one(spark, blank_to_null, "   A B \t\x1c") == "A B"
    assert one(spark, blank_to_null, " 　 ") is None
    assert one(spark, blank_to_null, None) is None


@pytest.mark.parametrize(
    "code,expected",
    [("MSH-207-LG", "MSH207LG"), ("msh207lg", "MSH207LG"), ("  AB-1 ", "AB1"), ("a b-1", "A B1")],
)
def test_normalize_sku(spark, code, expected):
    assert one(spark, normalize_sku, code) == expected


def test_flags_read_in_every_letter_case_and_padding(spark):
    expected = {}
    for word, flag in {"true": True, "yes": True, "1": True, "false": False, "no": False, "0": False}.items():
        for cases in itertools.product(*({c.lower(), c.upper()} for c in word)):
            expected["".join(cases)] = flag
        expected[f" \t{word}  "] = flag
    assert results(spark, parse_flag, expected) == expected


def test_other_text_is_no_flag(spark):
    texts = ["delivered", "y e s", "trueno", "10", "-1", "01", "   ", "", None]
    assert results(spark, parse_flag, texts) == dict.fromkeys(texts)


def test_keyword_flag_is_case_insensitive_and_null_preserving(spark):
    def flag(c):
        return keyword_flag(c, "partial")

    assert one(spark, flag, "PARTIAL shipment") is True
    assert one(spark, flag, "impartially packed") is True
    assert one(spark, flag, "reship") is False
    assert one(spark, flag, None) is None


def test_surrogate_key_matches_known_id(spark):
    df = spark.createDataFrame([("MSH207LG", "SOUTH")], "a string, b string")
    assert df.select(surrogate_key("a", "b")).first()[0] == "0fea11840d1997c2ab9296beefb87c12"


def test_dates_are_whole_texts_of_real_days(spark):
    texts = ["2/29/2024", "2/29/2023", "02/09/2024", "2024-2-9", "2024-13-01", "0000-01-01", "2024-02-09\n", "2/9/2024\n", " 2024-02-09", "2/9/24"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select("i", normalize_date("t").cast("string").alias("d")).orderBy("i").collect()
    assert [r.d for r in found] == ["2024-02-29", None, "2024-02-09", "2024-02-09", None, "0000-01-01", None, None, None, None]
