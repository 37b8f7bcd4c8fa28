"""The text operators on small tables against brute force, exact round trips and hand-made cases.

All texts here are made up for the tests.
"""

import hashlib
import random
import re
import string
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from fillwise.llm import (
    decontamination,
    license_scan,
    order_minhash,
    quality,
    simhash_dedup,
    substring_dedup,
    texts,
    toxicity,
    url_filter,
    warc,
)
from fillwise.llm.components import connected_components
from fillwise.sources.tables import scratch_dir

# A column of documents, and columns whose names operators use inside.
SCHEMA = "doc_id long, text string, lang string, Document string, result string, place int, text_hash long, leaks int"


def prose(seed, count, vocabulary=3000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(count))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "xx", "d", "r", 1, 2, 3) for i, t in rows], SCHEMA)


PASSAGE = prose("passage", 70)
ODD = [
    (1, prose(1, 200)),
    (2, prose(2, 80) + " " + PASSAGE + " " + prose(3, 50)),
    (3, prose(4, 30) + "\n" + PASSAGE + "\n" + prose(5, 90)),
    (4, None),
    (5, ""),
    (6, " \n\t"),
    (7, "word"),
    (8, prose(1, 200)),
    (8, prose(1, 200)),
    (8, prose(6, 20)),
    (None, prose(7, 40)),
    (None, PASSAGE),
    (9, "a" * 50_000),
    (10, "é漢字 " * 9_000),
]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


# Words and shingles


def test_words_match_a_regular_expression():
    rows = [t for _, t in ODD] + ["A-b c", "x", "-", "end", "Ünder_score 12"]
    found = texts.words(pa.array(rows, pa.string()))
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for row, text in enumerate(rows):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        assert [found.text(i).decode() for i in range(found.first[row], found.first[row + 1])] == pattern.findall(lowered)


def test_slices_cover_every_text_once():
    column = pa.array(["x" * n for n in (5, 0, 30, 1, 1, 9)] + [None])
    parts = list(texts.slices(column, most_bytes=10))
    assert [i for p in parts for i in range(p.start, p.stop)] == list(range(7))
    assert list(texts.slices(pa.array([], pa.string()))) == []


# Near duplicates


def plain_fingerprint(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or "")) if w]
    parts = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_plain_definition():
    for _, text in ODD:
        assert simhash_dedup.fingerprint(text) == plain_fingerprint(text)


def test_links_connect_what_all_pairs_would(spark, monkeypatch):
    draw = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        chain = draw.getrandbits(64)
        for _ in range(draw.choice([1, 2, 12])):
            prints.add(chain)
            for _ in range(draw.randrange(1, 5)):
                chain ^= 1 << draw.randrange(64)
    prints = sorted(prints)
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 3:
                parent[root(a)] = root(b)
    expected = {frozenset(p for p in prints if root(p) == r) for r in {root(p) for p in prints}}

    monkeypatch.setattr(simhash_dedup, "PART_ROWS", 4)  # cut nearly every bucket
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash_dedup.near_links(spark.createDataFrame([(p,) for p in signed], "print long"))
    groups = {}
    for row in connected_components(links).collect():
        groups.setdefault(row.root, set()).add(row.node % (1 << 64))
    found = {frozenset(g) for g in groups.values()}
    assert found == {g for g in expected if len(g) > 1}


def test_near_duplicates_of_odd_rows(odd, empty):
    rows = simhash_dedup.simhash_components(odd).collect()
    assert len(rows) == len(ODD)
    group = {r.doc_id: r.component_id for r in rows if r.doc_id not in (None, 8)}
    assert group[1] == 1 and group[4] == group[5] == group[6] == 4 and group[2] == 2
    assert Counter(r.component_id for r in rows if r.doc_id == 8) == {1: 2, 8: 1}
    kept = simhash_dedup.keep_one_of_each_group(odd)
    assert kept.columns == odd.columns
    assert Counter(r.doc_id for r in kept.collect()) == {1: 1, 2: 1, 3: 1, 4: 1, 7: 1, 8: 1, 9: 1, 10: 1, None: 2}
    assert simhash_dedup.simhash_components(empty).count() == 0
    assert simhash_dedup.keep_one_of_each_group(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(links).collect()
    assert len(rows) == 301 and {r.root for r in rows} == {0}


# Repeated passages


def test_gear_hashes_match_the_rolling_definition():
    data = np.frombuffer(prose(1, 40).encode(), np.uint8)
    rolled, h = [], 0
    for byte in data:
        h = ((h << 1) + int(substring_dedup._GEAR[byte])) & 0xFFFFFFFF
        rolled.append(h)
    assert substring_dedup.gear_hashes(data).tolist() == rolled


def test_insertion_moves_only_near_cuts():
    text = prose(8, 2000)
    ends = {len(text) - e for e in substring_dedup.chunk_ends(np.frombuffer(text.encode(), np.uint8)).tolist()}
    longer = "new words here " + text
    after = {len(longer) - e for e in substring_dedup.chunk_ends(np.frombuffer(longer.encode(), np.uint8)).tolist()}
    assert len(ends ^ after) <= 4


def test_repeated_passages_keep_one_copy(odd, empty):
    kept = substring_dedup.remove_repeated_passages(odd)
    assert kept.columns == odd.columns
    rows = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(rows) == len(ODD)
    by_id = dict(rows)
    before = dict(ODD)
    middle = " ".join(PASSAGE.split()[25:45])
    assert by_id[2] == before[2] and middle in by_id[2]
    assert middle not in by_id[3] and by_id[3].startswith(before[3][:100])
    assert by_id[4] is None
    for i in (9, 10):  # a few signs over and over: one copy of each chunk stays
        assert by_id[i][:80] == before[i][:80] and len(by_id[i]) < len(before[i]) / 10
    assert [t for i, t in rows if i == 8].count("") == 2  # repeats of document 1
    assert substring_dedup.substring_dedup(empty).count() == 0


def digests(text):
    data = text.encode()
    return set(substring_dedup.chunk_digests(data, substring_dedup.chunk_ends(np.frombuffer(data, np.uint8))))


def test_passages_of_51_words_are_cut_nearly_whole():
    left = []
    for seed in range(200):
        passage = prose(f"shared {seed}", 51)
        first, second = (f"{prose(f'{k} {seed}', 90)} {passage} {prose(f'{k + 2} {seed}', 90)}" for k in (1, 2))
        removed = substring_dedup.split_repeats(second, digests(first))[3]
        assert removed
        left.append(1 - removed / len(passage))
    assert sum(left) / len(left) < 0.15


@pytest.mark.parametrize("signs", ["".join(map(chr, range(0x4E00, 0x5200))), "abcdefghijklmnopqrstuvwxyz(){};=,.0123456789"])
def test_passages_without_spaces_are_cut_wherever_they_stand(signs):
    draw = random.Random(3)
    before, passage, other, after = ("".join(draw.choices(signs, k=k)) for k in (501, 400, 270, 300))
    removed = substring_dedup.split_repeats(other + passage + after[::-1], digests(before + passage + after))[3]
    assert 0.8 * len(passage.encode()) < removed <= len(passage.encode())


def test_a_text_keeps_one_copy_of_its_own_passages():
    first, repeated = prose("own", 60), prose("between", 40)
    text, _, _, removed = substring_dedup.split_repeats(f"{first} " + f"{repeated} " * 100 + first, set())
    assert text.startswith(f"{first} {repeated} ") and len(text) < 1.3 * len(f"{first} {repeated} ")
    assert removed == len(f"{first} " + f"{repeated} " * 100 + first) - len(text)


# Benchmark items


def test_benchmark_items_are_found_and_others_left(spark, empty):
    items = {1: prose("a", 60), 2: prose("b", 12), 3: "too short", 4: None}
    edited = items[1].split()
    edited[20] = "changed"
    docs = table(
        spark,
        [
            (1, prose(11, 300) + " " + items[1].upper() + ", " + prose(12, 100)),
            (2, prose(13, 50) + " " + " ".join(edited)),
            (3, items[2]),
            (4, prose(14, 500)),
            (5, None),
            (6, " ".join(items[1].split()[:15]) + " " + prose(15, 60)),
            (None, items[2]),
        ],
    )
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(1, 1), (2, 1), (3, 2), (None, 2)}
    exact = next(r for r in rows if r.doc_id == 1)
    assert (exact.first_word, exact.words, exact.distance, exact.similarity) == (300, 60, 0, 1.0)
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {4, 5, 6}
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 7
    assert decontamination.benchmark_leaks(empty, benchmark).count() == 0


def test_block_index_finds_every_item_within_the_radius():
    draw = np.random.default_rng(5)
    own = [draw.integers(0, 1 << 63, 30).astype(np.uint64) for _ in range(50)]
    index = decontamination.BenchmarkIndex(list(range(50)), own)
    near = index.prints.copy()
    for bit in draw.choice(64, decontamination.RADIUS, replace=False):
        near ^= np.uint64(1 << int(bit))
    found = {(w, i) for _, w, i in index.within(near, np.arange(50))}
    brute = {(w, i) for w in range(50) for i in range(50) if int(near[w] ^ index.prints[i]).bit_count() <= decontamination.RADIUS}
    assert found == brute and {(i, i) for i in range(50)} <= found


# Classifiers


def labelled(spark, kind):
    """Documents of which every third has an insult or a symbol after each word (made up), and their labels."""
    docs, labels = [], []
    for i in range(600):
        words = prose(i, 30 + i % 50, 400).split()
        marked = i % 3 == 0
        if marked and kind == "toxic":
            words[len(words) // 2] = ("blockhead", "nincompoop")[i % 2]
        elif marked:
            words = [w + "$$" for w in words]
        docs.append((i, " ".join(words)))
        labels.append((i, int(marked) if kind == "toxic" else int(not marked)))
    odd = [(None, "text"), (1000, None), (1001, ""), (1000, "x" * 30_000)]
    return table(spark, docs + odd), spark.createDataFrame(
        labels + [(None, 1), (1, None), (2, 7)], f"doc_id long, {kind} int"
    )


@pytest.mark.parametrize(
    ("kind", "job", "folds", "held_out"),
    [("toxic", toxicity.toxicity_scores, 5, 0), ("quality", quality.quality_scores, 3, 1)],
)
def test_held_out_accuracy(spark, empty, kind, job, folds, held_out):
    docs, labels = labelled(spark, kind)
    rows = job(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    truth = {r.doc_id: r[kind] for r in labels.collect() if r[kind] in (0, 1)}
    held = [r for r in rows if r.doc_id is not None and r.held_out and r.doc_id in truth]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held_out) for r in rows if r.doc_id is not None)
    assert sum(r.predicted == truth[r.doc_id] for r in held) / len(held) > 0.95
    assert job(docs, labels.limit(0)).count() == docs.count()
    assert job(empty, labels).count() == 0


def test_drop_toxic_keeps_ordinary_documents(spark):
    docs, labels = labelled(spark, "toxic")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert len([i for i in range(600) if i % 3 and i not in ids]) <= 8 and len([i for i in range(0, 600, 3) if i in ids]) <= 8


# URLs


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("site.org", "/a/", "block"), ("Site.org", "/a/b", "allow"), ("x.com", "", "block"), ("x.com", "", "allow")],
        "host string, path string, verdict string",
    )
    cases = {
        "http://site.org/a/c": ("site.org", "/a/c", "site.org/a/", "block"),
        "http://W.SITE.org/a/bc?q=/x": ("w.site.org", "/a/bc", "site.org/a/b", "allow"),
        "http://mysite.org/a/c#f": ("mysite.org", "/a/c", "org/", "allow"),
        "http://site.org?x": ("site.org", "", None, "deny"),
        "http://x.com": ("x.com", "", "x.com", "block"),
        "u://a/://b.org/": ("a", "/://b.org/", None, "deny"),
        "site.org/a/": ("", "", None, "deny"),
        "": ("", "", None, "deny"),
        None: ("", "", None, "deny"),
    }
    rows = [(i % 4, url, "h") for i, url in enumerate(cases)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, rules, default="deny").collect()
    expected = Counter((i % 4, *result) for i, result in enumerate(cases.values()))
    assert Counter(map(tuple, found)) == expected + expected
    assert url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(rows)


# Licences


def test_licence_labels(spark, odd, empty):
    docs = table(
        spark,
        [
            (1, "Some words. Released under the MIT License. Under the MIT license!"),
            (2, "This work is licensed under the GNU General Public License, version 3."),
            (3, "Apache License, Version 2.0 and CC BY-NC 4.0"),
            (4, "the mit under license"),
            (5, "ends with under the mit"),
            (6, "license and more"),
            (7, None),
        ],
    )
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert tuple(rows[1])[1:7] == (11, 2, 3, 7, "mit", "mit")
    assert rows[2].base_labels == "" and rows[2].labels == "gpl-3" and rows[2].score == pytest.approx(1)
    assert rows[3].labels == "apache-2,cc-by-nc" and rows[3].n_base == 2
    assert all(rows[i].labels == "" and rows[i].n_base == 0 and rows[i].first_word is None for i in (4, 5, 6, 7))
    assert rows[7].n_words == 0 and rows[7].score == 0
    assert license_scan.scan_licenses(odd).count() == len(ODD)
    assert license_scan.scan_licenses(empty).count() == 0


def test_standard_licence_headers(spark):
    header = "it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation{} version {} of the License"
    wanted = {  # usual wordings, made up into notices for the test
        "Copyright 2001 Someone. All rights reserved.": "all-rights-reserved",
        header.format("", ", either", "3"): "gpl-3",
        header.format("", "; either", "2"): "gpl-2",
        header.format("Lesser ", "; either", "2.1"): "lgpl-2.1",
        header.format("Affero ", ", either", "3"): "agpl-3",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights": "cc0",
        "under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "under the Creative Commons Attribution License": "cc-by",
        "all rights are reserved, creative commons of a general public": "",
    }
    rows = license_scan.scan_licenses(table(spark, list(enumerate(wanted)))).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(wanted.values()))


# Order-sensitive fingerprints


def test_edited_texts_and_neighbours(odd, empty, monkeypatch):
    monkeypatch.setattr(order_minhash, "BUCKET_ROWS", 3)
    rows = order_minhash.edited_fingerprints(odd.where("doc_id is not null and doc_id != 8")).orderBy("doc_id").collect()
    ordered = sorted((i, t or "") for i, t in ODD if i not in (None, 8))
    assert [r.doc_id for r in rows] == [i for i, _ in ordered]
    for place, (row, (_, text)) in enumerate(zip(rows, ordered)):
        following, cut = ordered[(place + 1) % len(ordered)][1], len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.near_next == 1) or text != following
        assert (row.fingerprint == row.edited_fingerprint) or edited != text
    assert rows[0].near_edited > 0.2 > rows[0].near_next
    assert order_minhash.edited_fingerprints(odd).count() == len(ODD)
    assert order_minhash.edited_fingerprints(empty).count() == 0


def test_moved_passages_change_the_fingerprint(spark):
    first, second = prose(1, 100), prose(2, 100)
    print_of = order_minhash.order_minhash(F.col("text"), selected=1000)
    rows = table(spark, [(1, f"{first} {second}"), (2, f"{second} {first}"), (3, "of" + " of" * 49), (4, "of" + " of" * 59)])
    found = {r.doc_id: r.p for r in rows.select("doc_id", print_of.alias("p")).collect()}
    assert found[1] != found[2] and 150 < len(set(found[1]) & set(found[2])) < 200
    assert len(found[3]) == 50 and len(found[4]) == 60  # repeated words count each time


def plain_order_fingerprint(text, selected):
    """The fingerprint by its definition, one word at a time."""

    def hashed(value, seed=42):
        data = value.encode() if isinstance(value, str) else value.to_bytes(8, "little")
        return xxhash.xxh64_intdigest(data, seed)

    def unspaced(c):
        return unicodedata.name(c, "").startswith(("CJK UNIFIED", "HIRAGANA", "THAI"))

    words = []
    for word in re.split("[ \t\n\r]", text):
        start = 0
        for i in range(1, len(word)):
            late = i > order_minhash.WHOLE_WORD and word[i - 1] in "aeiouAEIOU05" + string.punctuation
            if unspaced(word[i - 1]) or unspaced(word[i]) or late:
                words.append(word[start:i])
                start = i
        words.append(word[start:])
    seen, kmers = Counter(), []
    for place, word in enumerate(words):
        pair = hashed(word) if place + 1 == len(words) else hashed(words[place + 1], hashed(word))
        kmer = pair % 2**33
        number = seen[kmer].to_bytes(4, "little")
        seen[kmer] += 1
        kmers.append((xxhash.xxh64_intdigest(number, hashed(kmer)) % 2**33, place))
    # The first bit is the sign of the number that is sorted.
    smallest = sorted(kmers, key=lambda k: ((k[0] + 2**32) % 2**33, k[1]))[:selected]
    in_order = [kmer for kmer, _ in sorted(smallest, key=lambda k: k[1])]
    pairs = [hashed(b, hashed(a)) for a, b in zip(in_order, in_order[1:])]
    return [h >> 32 for h in [*pairs, hashed(in_order[-1])]]


def test_fingerprints_match_their_definition_in_any_script(spark):
    draw = random.Random(5)
    han = "".join(chr(draw.randrange(0x4E00, 0x9FA0)) for _ in range(900))
    thai = "".join(chr(draw.randrange(0x0E01, 0x0E2F)) for _ in range(900))
    code = "".join(draw.choice(string.ascii_letters + string.digits + "+/") for _ in range(4000))
    english = prose(3, 400)
    sources = [han, thai, code, english, f"{english}\n{han[:50]} mixed{han[50:90]}text {code[:300]}"]
    for edited in (text[: len(text) * 3 // 4] + text[: len(text) // 4][::-1] for text in list(sources)):
        sources.append(edited)
    sources += ["", " ", "x", "漢", "a" * 500, "of of of of", code[:64], code[:65] + " " + code[:66]]
    prints = order_minhash.order_minhash(F.col("text")).alias("tuples")
    found = {r.doc_id: r.tuples for r in table(spark, list(enumerate(sources))).select("doc_id", prints).collect()}
    assert found == {i: plain_order_fingerprint(text, order_minhash.SELECTED) for i, text in enumerate(sources)}
    for i in range(5):  # three quarters of the text are the same in every script
        assert len(set(found[i]) & set(found[i + 5])) > 0.2 * len(set(found[i]) | set(found[i + 5])), i


# Archives


def test_archive_round_trip(spark, tmp_path):
    long = prose(1, 400)
    pages = [
        (1, "http://a/\r\nX: y", long), (2, None, long), (7, "http://b/", long), (7, "http://b/", long), (3, "u", None),
        (4, "u", "short"), (5, "u", "short"), (None, "u", long), (6, "é", "<p>漢</p>" * 300),
    ]
    docs = spark.createDataFrame([(*p, 1, "d") for p in pages], "page_id long, url string, html string, shard int, digest string")
    folders = []
    for parts in (1, 3):
        path = scratch_dir(spark, "test-archive")
        warc.write_archive(docs.repartition(parts), path, shard_bytes=4000, roll_bytes=500)
        folders.append(path.removeprefix("file:"))
    rows = warc.read_archive(spark, folders[0]).collect()
    payload = {p[0]: (p[2] or "").encode() for p in pages}
    assert Counter(r.page_id for r in rows) == Counter(p[0] for p in pages)
    for r in rows:
        assert (r.payload_bytes, r.payload_digest) == (len(payload[r.page_id]), hashlib.sha1(payload[r.page_id]).hexdigest())
        revisits = r.page_id in (1, 2, None)
        assert (r.record_type, r.refers_to) == (("revisit", 7) if revisits else ("response", None))
        assert r.payload == (None if revisits else payload[r.page_id])
    import os

    contents = [{n: open(f"{f}/{n}", "rb").read() for n in sorted(os.listdir(f)) if n[0] != "."} for f in folders]
    assert contents[0] == contents[1] and len(contents[0]) > 3  # the same files from any partitioning
    none = scratch_dir(spark, "test-archive")
    warc.write_archive(docs.limit(0), none)
    assert warc.read_archive(spark, none).count() == 0
