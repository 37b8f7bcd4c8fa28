"""Benchmark items in documents, against a plain search of every window.

All texts here are made up for the tests.
"""

import random
import tracemalloc
from collections import Counter
from math import log1p

import numpy as np
import pyarrow as pa

from fillwise.llm import decontamination
from fillwise.llm.decontamination import RADIUS, SHINGLE_WORDS, SIMILARITY, BenchmarkIndex
from fillwise.llm.texts import character_word_hashes, shingles

CHINESE = "".join(chr(0x4E00 + random.Random(3).randrange(3000) + k) for k in range(300))


def prose(seed, count, vocabulary=3000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(count))


def edited(seed, text, changes):
    """``text`` with some words replaced, dropped or doubled."""
    draw, words = random.Random(seed), text.split()
    for _ in range(changes):
        place = draw.randrange(len(words))
        words[place : place + 1] = draw.choice([["other"], [], [words[place]] * 2])
    return " ".join(words)


def text_shingles(text, width=SHINGLE_WORDS):
    return shingles(character_word_hashes(pa.array([text]))[0], width)


def windows_like(items, text):
    """(item, start, similarity) of every window as long as an item that is similar enough, by counting."""
    own = [Counter(text_shingles(item).tolist()) for item in items]
    having = Counter(h for counts in own for h in counts)
    weight = {h: round(1000 * log1p(len(items) / n)) for h, n in having.items()}
    found = text_shingles(text).tolist()
    for item, counts in enumerate(own):
        size = min(sum(counts.values()), len(found))
        for start in range(len(found) - size + 1):
            window = Counter(found[start : start + size])
            both, either = (
                sum(weight.get(h, round(1000 * log1p(len(items)))) * n for h, n in c.items())
                for c in (window & counts, window | counts)
            )
            if both >= SIMILARITY * either:
                yield item, start, both / either


def test_leaks_are_those_of_a_plain_search():
    # Few different words in some items, so that shingles repeat inside windows.
    items = [prose(f"item{k}", 40 + 3 * k, vocabulary=3 if k % 4 == 0 else 500) for k in range(12)]
    index = BenchmarkIndex(list(range(12)), [text_shingles(t) for t in items])
    alike = caught = 0
    for seed in range(72):
        item = items[seed % 12]
        text = " ".join([prose(seed, 40), edited(seed, item, seed // 12 % 3), prose(-seed, seed % 30), item[: len(item) // 2]])
        expected = {}
        for found, start, similarity in windows_like(items, text):
            expected.setdefault(found, {})[start] = similarity
        every = text_shingles(text)
        leaks = index.leaks(every, index.hits(every)) if len(index.hits(every)) else []
        for found, start, _, apart, similarity in leaks:
            assert apart <= RADIUS and abs(expected[found][start] - similarity) < 1e-9
        alike += len(expected)
        caught += len(leaks)
    assert alike > 50 and caught >= 0.97 * alike


def test_short_and_unspaced_items_are_found(spark):
    items = {1: "four words in row", 2: CHINESE, 3: "?!", 4: "漢字語", 5: prose(5, 30)}
    docs = {
        1: f"{prose(1, 50)} four Words, in row {prose(2, 9)}",
        2: f"前{CHINESE}後",
        3: f"{CHINESE[:150]}{CHINESE[230:]}",
        4: "four words in another row",
        5: "一漢字語二",
        6: "漢字",
        7: "?!",
        8: None,
    }
    docs = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(1, 1), (2, 2), (5, 4)}
    in_parts = decontamination.benchmark_leaks(docs, benchmark, most_bytes=20)
    assert {(r.doc_id, r.item_id) for r in in_parts.collect()} == found
    kept = decontamination.drop_contaminated(docs, benchmark, most_bytes=20)
    assert {r.doc_id for r in kept.collect()} == {3, 4, 6, 7, 8}


def test_a_long_item_needs_little_memory():
    item = prose("long", 40_000, vocabulary=10**6)
    own = text_shingles(item)
    found = text_shingles(f"{prose(1, 20_000)} {edited(1, item, 500)} {prose(2, 20_000)}")
    tracemalloc.start()
    index = BenchmarkIndex([7], [own])
    ((item_id, _, words, _, similarity),) = index.leaks(found, index.hits(found))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (item_id, words) == (7, 40_000) and similarity > SIMILARITY
    assert peak < 200 << 20


def test_texts_are_hashed_alike_in_one_piece_and_in_many():
    texts = pa.array([prose(1, 300), None, "", CHINESE + "abc漢 d’e", "x" * 500, "a。b"])
    hashes, first = character_word_hashes(texts)
    pieces, bounds = character_word_hashes(texts, most_bytes=64)
    assert np.array_equal(hashes, pieces) and np.array_equal(first, bounds)
    assert np.diff(first).tolist() == [300, 0, 0, 304, 1, 2]
