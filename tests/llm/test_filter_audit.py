"""The filter audit against a plain version that runs every order of the filters."""

import random
import re
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fillwise.llm import filter_audit

SCHEMA = "doc_id long, source string, text string, digest string, n int, part string"
LABELS = "doc_id long, quality int, toxic int, part string"


def fails(rows):
    """The set of filters that each row fails."""
    found = []
    for doc_id, _, text in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        smaller = [i for i, _, t in rows if i is not None and doc_id is not None and i < doc_id and (t or "") == text]
        tests = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": smaller,
        }
        found.append({letter for letter, failed in tests.items() if failed})
    return found


def expected(rows, labels):
    failed, result = fails(rows), set()
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, flag in labels if flag == 1}
    for part in {source or "" for _, source, _ in rows}:
        own = [(r[0], f) for r, f in zip(rows, failed) if (r[1] or "") == part]
        steps, shapley = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                shapley[letter] += len(gone)
                every = sum(letter in f for _, f in own)
                steps.append((
                    part, "".join(order), step, len(left), len(gone), every - len(gone),
                    sum(f == {letter} for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ))
        result |= {(*s, shapley[s[1][s[2] - 1]]) for s in steps}
    return result


def rows(seed, count):
    """Made-up texts of all kinds, among them many copies, nulls and repeated rows."""
    draw = random.Random(seed)
    found = []
    for i in range(count):
        words = [f"w{draw.randrange(draw.choice([12, 4000]))}" for _ in range(draw.choice([0, 3, 49, 50, 51, 90]))]
        text = draw.choice([" ", "\n", "\x0b\t", "  "]).join(words)
        text = draw.choice([text, text.upper(), text + " $", text + " É漢", "same", "Same text " * 40, None, ""])
        found.append((draw.choice([i, i, i, 3, None]), draw.choice(["a", "a", "b", "", None]), text))
    return found + found[:5] + [(10**6, "long", "Ab cd\n" * 400_000), (10**6 + 1, "long", "x" * 2_500_000)]


@pytest.mark.parametrize("seed", [1, 2])
def test_audit_matches_a_plain_version(spark, seed):
    docs = rows(seed, 150)
    labels = [(i, i % 3 % 2, int(i % 7 == 0)) for i in range(120)] + [(5, 1, 1), (5, None, None), (None, 1, 1)]
    found = filter_audit.filter_audit(
        spark.createDataFrame([(*r, "d", 1, "p") for r in docs], SCHEMA).repartition(5),
        spark.createDataFrame([(*r, "p") for r in labels], LABELS),
    ).collect()
    best = [(i, max((q or 0) for j, q, _ in labels if j == i), max((t or 0) for j, _, t in labels if j == i)) for i in range(120)]
    assert len(found) == len({r[0] for r in found}) * 600
    assert {tuple(r) for r in found} == expected(docs, best)


def test_an_empty_table_has_no_rows(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)
    assert filter_audit.filter_audit(docs, labels).collect() == []


def test_the_sketch_passes_every_repeated_text_and_few_others(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, F.lit("copy")).otherwise(F.col("id").cast("string")).alias("text")
    )
    passed = {r.doc_id for r in docs.where(filter_audit.DuplicateSketch(docs).may_repeat()).collect()}
    assert {i for i in range(20_000) if i % 10 == 0} <= passed
    assert len(passed) < 2000 + 600


def test_segments_cover_all_cells():
    hashes = np.arange(1000)
    size = filter_audit.SEGMENT * 4
    parts = list(filter_audit.count_cells([pa.RecordBatch.from_arrays([pa.array(hashes)], names=["hash"])], size))
    found = np.concatenate([
        np.frombuffer(p["cells"][0].as_py(), np.uint32) + p["segment"][0].as_py() * filter_audit.SEGMENT for p in parts
    ])
    assert sorted(found) == sorted(set(filter_audit.cells(hashes, size).ravel().tolist()))
