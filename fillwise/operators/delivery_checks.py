"""Data tests counted file by file, so that a delivery is judged by its own lines.

The tests here look at one row at a time, of relations in which every row comes
from one line of a feed. What they find is kept as a small table of faults for
each file: which test, which value, on how many lines. Faults of several files add
up to what the same tests find on all their lines together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.operators.quality import ERROR, NOT_NULL_TESTS
from fillwise.operators.validation import DEFAULT_REGION, REGIONS

#: The feed that each relation comes from.
FEED_OF = {"raw_orders": "orders", "stg_orders": "orders", "raw_fulfillment": "fulfillment"}
#: Accepted values by relation and column; NULL passes.
ACCEPTED = {("stg_orders", "region"): (*REGIONS, DEFAULT_REGION)}
#: Keys that must never be NULL once staged.
KEYS = (("stg_orders", "order_id"),)
FAULTS_SCHEMA = (
    "relation string, column_name string, check_name string, value string, lines bigint, file_id bigint"
)


def declared_tests() -> list[tuple[str, str, str]]:
    """(relation, column, test) of every test that can be counted file by file."""
    return [
        *((relation, column, "not_null") for relation in FEED_OF for column in NOT_NULL_TESTS[relation]),
        *((relation, column, "accepted_values") for relation, column in ACCEPTED),
        *((relation, column, "no_null_key") for relation, column in KEYS),
    ]


def _fails(relation: str, column: str, test: str) -> Column:
    if test == "accepted_values":
        return ~F.col(column).isin(*ACCEPTED[relation, column])
    return F.col(column).isNull()


def file_faults(df: DataFrame, relation: str) -> DataFrame:
    """What the tests of ``relation`` find in ``df``, its rows with their ``file_id``; see ``FAULTS_SCHEMA``.

    Only rows with a fault are shuffled, after being counted where they are read.
    """
    found = [
        F.when(
            _fails(relation, column, test),
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(test).alias("check_name"),
                (F.col(column) if test == "accepted_values" else F.lit(None)).cast("string").alias("value"),
            ),
        )
        for of, column, test in declared_tests()
        if of == relation
    ]
    keys = ("relation", "column_name", "check_name", "value")
    return (
        df.select("file_id", F.inline(F.array_compact(F.array(*found))))
        .withColumn("relation", F.lit(relation))
        .groupBy(*keys, "file_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(*keys, "lines", "file_id")
    )


def _outcomes(tests: DataFrame, faults: DataFrame, by: list[str]) -> DataFrame:
    observed = F.when(F.col("check_name") == "accepted_values", F.count_distinct("value")).otherwise(F.sum("lines"))
    counted = faults.groupBy(*by).agg(observed.alias("found"))
    return tests.join(counted, by, "left").select(
        *by,
        F.lit(ERROR).alias("severity"),
        F.coalesce("found", F.lit(0)).cast("bigint").alias("observed"),
        F.col("found").isNull().alias("passed"),
    )


def report_by_file(files: DataFrame, faults: DataFrame) -> DataFrame:
    """The outcome of every test for each of ``files`` (file_id, feed), one row each."""
    tests = F.array(
        *(
            F.struct(
                F.lit(FEED_OF[relation]).alias("of"),
                F.lit(relation).alias("relation"),
                F.lit(column).alias("column_name"),
                F.lit(test).alias("check_name"),
            )
            for relation, column, test in declared_tests()
        )
    )
    each = files.select("file_id", "feed", F.inline(tests)).where("of = feed")
    return _outcomes(each, faults, ["file_id", "relation", "column_name", "check_name"])


def combined_report(faults: DataFrame) -> DataFrame:
    """The outcome of every test over all files that ``faults`` covers, as if their lines were tested at once."""
    tests = faults.sparkSession.createDataFrame(
        declared_tests(), "relation string, column_name string, check_name string"
    )
    return _outcomes(tests, faults, ["relation", "column_name", "check_name"])
