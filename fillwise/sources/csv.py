"""CSV feed readers.

A feed file is UTF-8, comma separated, with a header. Columns are bound by
each file's own header, never by position, so files may order their columns
freely and add columns that are ignored. Quoted fields may hold commas,
doubled quotes and line breaks. A record with too few fields has NULL for the
others.

A large file is read by several tasks. None of them can tell whether its
range of the file begins inside a quoted field, so each numbers its records for
both cases; what the ranges before it come to then decides which case holds.
Only records of several lines need a shuffle to be put together.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillwise.sources.exports import (
    FULFILLMENT_COLUMNS,
    FULFILLMENT_OPTIONAL,
    ORDER_COLUMNS,
    HeaderError,
)
from fillwise.sources.tables import written

_FIELD = '(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|)'
#: Lines that end outside quotes, having begun outside or inside.
_CLOSED = (
    re.compile(f"{_FIELD}(?:,{_FIELD})*+"),
    re.compile(f'(?:[^"]++|"")*+"[^,]*+(?:,{_FIELD})*+'),
)

#: What a line is: blank between records, a whole record, or part of one.
BLANK, WHOLE, PART = 0, 1, 2
_CASE = "struct<record:bigint,kind:tinyint,open:boolean>"


def ends_open(line: str, inside: bool) -> bool:
    """Whether a quoted field is open at the end of ``line``, having been ``inside`` one at its start."""
    return not _CLOSED[inside].fullmatch(line)


def number_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the records of each range of a file for both cases of how it begins.

    Rows are (source_file, start, position, value), the lines of a range in order.
    """
    here, cases = None, []
    for batch in batches:
        files, starts, _, values = batch.columns
        quoted = pc.match_substring(values, '"').to_pylist()
        found: tuple[list[dict], list[dict]] = [], []
        for row, (place, has_quotes) in enumerate(zip(zip(files.to_pylist(), starts.to_pylist()), quoted)):
            if place != here:
                here, cases = place, [(0, False), (0, True)]
            line = values[row].as_py() if has_quotes else None
            blank = not has_quotes and values[row].as_py() in ("", "\r")
            for case, (record, inside) in enumerate(cases):
                open_after = ends_open(line, inside) if has_quotes else inside
                kind = PART if inside or open_after else BLANK if blank else WHOLE
                record += kind != BLANK and not inside
                cases[case] = record, open_after
                found[case].append({"record": record, "kind": kind, "open": open_after})
        kinds = pa.struct([("record", pa.int64()), ("kind", pa.int8()), ("open", pa.bool_())])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *(pa.array(case, kinds) for case in found)], names=[*batch.schema.names, "outside", "inside"]
        )


def place_ranges(ranges: pa.Table) -> pa.Table:
    """The ranges of a file: how many records begin before each, and whether one is open there."""
    before, inside, placed = 0, False, []
    for row in sorted(ranges.to_pylist(), key=lambda r: r["start"]):
        placed.append({"source_file": row["source_file"], "start": row["start"], "before": before, "open": inside})
        end = row["last"]["inside" if inside else "outside"]
        before, inside = before + end["record"], end["open"]
    return pa.Table.from_pylist(placed)


def csv_records(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """(source_file, record, text) of every record in files or folders, the header being record 1."""
    read = (
        spark.read.options(recursiveFileLookup=True, lineSep="\n")
        .text([paths] if isinstance(paths, str) else list(paths))
        .select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("position"),
            "value",
        )
    )
    # Written, since another read could divide the files in another way.
    schema = f"source_file string, start bigint, position bigint, value string, outside {_CASE}, inside {_CASE}"
    lines = written(read.mapInArrow(number_records, schema), "csv-lines")
    last = F.max_by(F.struct("outside", "inside"), "position")
    ranges = (
        lines.groupBy("source_file", "start")
        .agg(last.alias("last"))
        .groupBy("source_file")
        .applyInArrow(place_ranges, "source_file string, start bigint, before bigint, open boolean")
    )
    ranges = written(ranges, "csv-ranges")
    own = F.when(F.col("open"), F.col("inside")).otherwise(F.col("outside"))
    placed = (
        lines.join(ranges, ["source_file", "start"])
        .select("source_file", "start", "position", "value", own["kind"].alias("kind"), (own["record"] + F.col("before")).alias("record"))
    )
    several = (
        placed.where(F.col("kind") == PART)
        .groupBy("source_file", "record")
        .agg(F.array_sort(F.collect_list(F.struct("start", "position", "value"))).alias("parts"))
        .select("source_file", "record", F.array_join("parts.value", "\n").alias("value"))
    )
    whole = placed.where(F.col("kind") == WHOLE).select("source_file", "record", "value")
    text = F.regexp_replace("value", r"\r\z", "")
    return whole.unionByName(several).select("source_file", "record", text.alias("text"))


def feed_headers(records: DataFrame) -> DataFrame:
    """source_file and header of every file of :func:`csv_records`."""
    return records.where("record = 1").select("source_file", F.ltrim("text", F.lit("\ufeff")).alias("header"))


def read_feed_csv(
    spark: SparkSession, paths: str | Iterable[str], columns, optional=()
) -> DataFrame:
    """:func:`bind_records` of the files in ``paths``, files or folders."""
    return bind_records(csv_records(spark, paths), columns, optional)


def bind_records(records: DataFrame, columns, optional=()) -> DataFrame:
    """The data lines of :func:`csv_records` by each file's own header: source_file, position and ``columns``.

    Every value stays text; an empty or missing field reads as NULL. Files that
    lack a required column fail the read, each named; a missing optional column
    reads as NULL. ``position`` is the place of a record among the file's data
    lines, from 1.
    """
    headers = written(feed_headers(records), "csv-headers")
    fields = {h: next(csv.reader([h]), []) for (h,) in headers.select("header").distinct().collect()}
    if not fields:
        raise ValueError("no feed files given")
    missing = {h: [c for c in columns if c not in names and c not in optional] for h, names in fields.items()}
    if any(missing.values()):
        bad = headers.where(F.col("header").isin([h for h, lacks in missing.items() if lacks]))
        files = sorted((unquote(r.source_file), r.header) for r in bad.collect())
        raise HeaderError("; ".join(f"{f} lacks required columns: {', '.join(missing[h])}" for f, h in files))

    def bound(header: str):
        """The declared columns of a record with this header."""
        names = fields[header]
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        found = F.from_csv("text", F.lit(schema), {"escape": '"', "multiLine": "true"})

        def declared(r):
            return F.struct(
                *((r[f"c{names.index(c)}"] if c in names else F.lit(None).cast("string")).alias(c) for c in columns)
            )

        # Named once, as the element of an array, a record is parsed once and not for every column.
        return F.transform(F.array(found), declared)[0]

    row = F.coalesce(*(F.when(F.col("header") == h, bound(h)) for h in fields))
    return (
        records.where("record > 1")
        .join(headers, "source_file")
        .select("source_file", (F.col("record") - 1).alias("position"), row.alias("row"))
        .select("source_file", "position", "row.*")
    )


def read_orders_csv(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Orders feed files as text columns bound by header name."""
    return read_feed_csv(spark, paths, ORDER_COLUMNS)


def read_fulfillment_csv(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Fulfillment feed files; ``delivery_confirmed`` may be absent from a header."""
    return read_feed_csv(spark, paths, FULFILLMENT_COLUMNS, FULFILLMENT_OPTIONAL)
