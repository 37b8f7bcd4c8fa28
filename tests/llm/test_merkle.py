"""The Merkle manifest against a plain version that builds every level as a list."""

import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fillwise.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, Root int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    fields = [None if f is None else str(f) for f in (doc_id, source, lang, n_chars, text)]
    return digest(*("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))


def climb(nodes):
    """The root of a list of digests, and the siblings of each on its way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for row, place in enumerate(at):
            begin = place - place % 16
            paths[row] += nodes[begin:place] + nodes[place + 1 : begin + 16]
            at[row] = place // 16
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    parts = defaultdict(list)
    for row in rows:
        parts[row[1]].append(row[:5])
    order = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    own = {}
    for source in order:
        parts[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        own[source] = climb([leaf(*r) for r in parts[source]])
    root, beyond = climb([own[s][0] for s in order])
    found = []
    for source, after in zip(order, beyond):
        for row, path in zip(parts[source], own[source][1]):
            text = row[4]
            tampered = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0
            changed = tampered and text is not None and any("A" <= c <= "Z" for c in text)
            found.append((row[0], leaf(*row), own[source][0], root, digest(*path, *after), not changed))
    return sorted(found, key=repr)


def row(doc_id, source, text="Text"):
    return (doc_id, source, "xx", len(text or ""), text, "t", 1)


CASES = {
    "one row": [row(1, "a")],
    "one row a source": [row(i, f"s{i:03}") for i in range(40)],
    "full and broken runs": [row(i, s) for s, n in (("a", 16), ("b", 17), ("c", 256), ("d", 257), ("e", 1)) for i in range(n)],
    "a large source": [row(i, "hot", f"Text {i}") for i in range(4500)] + [row(9999, "z")],
    "nulls, repeats and other scripts": [
        (None, None, None, None, None, None, None),
        (None, None, "xx", 3, "Abc", "t", 1),
        (5, None, "xx", 0, "", "t", 1),
        (5, "", "xx", 0, "", "t", 1),
        (5, "é", "xx", 4, "Éa漢字", "t", 1),
        (5, "z", "xx", 1, "A", "t", 1),
        *[(5, "z", "xx", 1, "A", "t", 1)] * 20,
        (5, "z", "xx", 1, "B", "t", 1),
        (7, "Z", "xx", 90_000, "Ab " * 30_000, "t", 1),
    ],
}


@pytest.mark.parametrize("name", CASES)
def test_manifest_matches_a_plain_version(spark, name):
    rows = CASES[name]
    found = merkle.tampering_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert all((r.folded_root == r.root) == r.verified for r in found)
    columns = ("doc_id", "leaf", "subroot", "root", "proof_sha256", "verified")
    assert sorted((tuple(r[c] for c in columns) for r in found), key=repr) == expected(rows)


def test_an_empty_table_has_no_rows(spark):
    assert merkle.tampering_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_columns_stay_and_new_ones_take_free_names(spark):
    rows = spark.createDataFrame(CASES["one row a source"], SCHEMA).withColumn("digest", F.sha2("text", 256))
    found = merkle.with_proofs(rows, "source", "doc_id", "digest")
    assert found.columns == [*rows.columns, "subroot", "root_", "siblings"]
    assert found.count() == 40
