import pytest
from pyspark.sql import functions as F

from fillwise.operators.dedup import discarded_rows, flag_duplicates, keep_latest, keep_latest_flagged


@pytest.fixture(scope="module")
def rows(spark):
    data = [
        ("a", "2025-01-20", 1),
        ("a", "2025-1-9", 2),  # greater as text: '1' > '0' at position 5
        ("b", "2025-02-01", 3),
        ("b", "2025-02-01", 3),  # word-for-word repeat
        ("c", None, 4),
        ("c", "2024-12-31", 5),
        ("d", "2025-03-01", 6),
        ("d", "2025-03-01", 7),  # tie on the date
    ]
    return spark.createDataFrame(data, "k string, d string, v int")


def test_keep_latest_compares_text_and_puts_nulls_last(spark, rows):
    got = {r["k"]: (r["d"], r["v"]) for r in keep_latest(rows, "k", "d").collect()}
    assert got["a"] == ("2025-1-9", 2)
    assert got["c"] == ("2024-12-31", 5)
    assert got["d"][0] == "2025-03-01" and got["d"][1] in (6, 7)
    assert keep_latest(rows, "k", "d").count() == 4


def test_flags_count_rows_per_key(spark, rows):
    flags = {r["k"]: r["dup"] for r in flag_duplicates(rows, "k", "dup").collect()}
    assert flags == {"a": True, "b": True, "c": True, "d": True}
    single = rows.where(F.col("k") == "a").limit(1)
    assert flag_duplicates(single, "k", "dup").first()["dup"] is False


def test_survivor_is_stable_and_repeat_of_survivor_is_discarded(spark, rows):
    first = keep_latest_flagged(rows, "k", "d").collect()
    again = keep_latest_flagged(rows.repartition(5), "k", "d").collect()
    assert sorted(first) == sorted(again)
    survivors = keep_latest(rows, "k", "d")
    lost = discarded_rows(rows, survivors, "k").collect()
    assert sorted((r["k"], r["v"]) for r in lost) == [("a", 1), ("b", 3), ("c", 4), ("d", 6)]


def test_hot_key_is_reduced_before_the_shuffle(spark):
    hot = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), F.col("id").cast("string"))).alias("k"),
        F.format_string("2025-01-%02d", (F.col("id") % 28 + 1).cast("int")).alias("d"),
        F.col("id").alias("v"),
    )
    result = keep_latest_flagged(hot, "k", "d")
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and "Window" not in plan
    row = result.where(F.col("k") == "HOT").first()
    assert row["d"] == "2025-01-28" and row["_is_duplicate"]
    assert result.count() == 20001
