"""The language model against a plain version that counts with dictionaries."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fillwise.llm import kneser_ney, stores

SCHEMA = "doc_id long, text string, score double, found string, times int"


def split(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall("[^\x20\x09-\x0D]+", lowered), None]


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


class Plain:
    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for text in texts:
            found = split(text)
            self.words.update(found)
            self.pairs.update(zip([None, *found], found))
        self.follows = Counter(after for _, after in self.pairs)
        self.off2, self.off1 = self.discounts(self.pairs), self.discounts(self.follows)

    @staticmethod
    def discounts(counts):
        n = Counter(counts.values())
        if not all(n[k] for k in (1, 2, 3, 4)):
            return [0, 0.5, 1, 1.5]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(k, max(0.05 * k, k - (k + 1) * y * n[k + 1] / n[k])) for k in (1, 2, 3))]

    def alone(self, word):
        total = len(self.pairs)
        spare = sum(self.off1[min(3, n)] for n in self.follows.values()) / total
        n = self.follows[word]
        return (n - self.off1[min(3, n)]) / total + spare / (len(self.words) + 1)

    def after(self, word, before):
        if not self.words[before]:
            return self.alone(word)
        n = self.pairs[before, word]
        free = sum(self.off2[min(3, m)] for (b, _), m in self.pairs.items() if b == before)
        return (n - self.off2[min(3, n)] + free * self.alone(word)) / self.words[before]


def rows(count):
    """Made-up texts with frequent and rare words, nulls, copies and other scripts."""
    draw = random.Random(count)
    found = []
    for i in range(count):
        words = [f"W{int(draw.paretovariate(0.6)) % 400}" for _ in range(draw.randrange(30))]
        text = draw.choice([" ", "\n", " \t"]).join(words)
        found.append((draw.choice([i, i, i, 7, None]), draw.choice([text, text, text.lower() + " É漢字", None, ""])))
    return found + found[:4]


def frame(spark, found):
    return spark.createDataFrame([(*r, 0.5, "f", 1) for r in found], SCHEMA).repartition(4)


def check(spark, found):
    plain = Plain([text for doc_id, text in found if not held_out(doc_id)])
    total, distinct = sum(plain.words.values()), len(plain.words)
    expected = []
    for doc_id, text in found:
        own = split(text)
        base = sum(math.log10((plain.words[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        score = sum(math.log10(plain.after(w, b)) for b, w in zip([None, *own], own))
        known = sum(plain.words[w] > 0 for w in own)
        expected.append((doc_id or -1, held_out(doc_id), len(own), known, total, round(base, 4), round(score, 4)))
    result = [
        (r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4), round(r.score, 4))
        for r in kneser_ney.language_model_scores(frame(spark, found)).collect()
    ]
    assert len(result) == len(expected)
    for one, other in zip(sorted(result), sorted(expected)):
        assert one == pytest.approx(other, abs=2e-4)


def test_scores_match_a_plain_version(spark):
    check(spark, rows(120))


def test_a_table_with_one_text(spark):
    check(spark, [(2, "One two two")])


def test_an_empty_table_has_no_rows(spark):
    assert kneser_ney.language_model_scores(frame(spark, [])).collect() == []


def test_probabilities_after_a_word_add_up_to_one():
    plain = Plain([text for _, text in rows(60)])
    for before in (None, "w1", "w399", "unknown"):
        assert sum(plain.after(w, before) for w in [*plain.words, "unknown"]) == pytest.approx(1)


def test_long_texts_have_the_same_tokens_in_pieces(monkeypatch):
    found = [text for _, text in rows(40)] + ["x" * 500 + " end " + "Y" * 70]
    whole = [list(map(int, t.words)) for t in kneser_ney.tokens(pa.array(found[:-1]))]
    monkeypatch.setattr(kneser_ney, "PIECE_BYTES", 64)
    parts = list(kneser_ney.tokens(pa.array(found)))
    assert sum((list(map(int, t.words)) for t in parts), [])[:-4] == sum(whole, [])
    assert sorted(set(sum((t.rows.tolist() for t in parts), []))) == list(range(len(found)))
    (long,) = kneser_ney.tokens(pa.array(["a " + "y" * 70]))
    assert long.words[1] == parts[-1].words[-2]


def test_a_frequent_first_word_has_several_parts():
    """A third of all words is the same one; its pairs must not fall to a single task."""
    table = kneser_ney.PairTable("", 64)
    pairs = kneser_ney.mix(np.arange(10_000).astype(np.uint64))
    hot = table.part(pairs, np.full(10_000, 5, np.uint64), np.full(10_000, 64 * kneser_ney.PART_PAIRS / 3))
    rare = table.part(pairs, np.full(10_000, 5, np.uint64), np.full(10_000, 100.0))
    assert len(set(hot.tolist())) > 40 and len(set(rare.tolist())) == 1


def test_look_up_finds_keys_in_their_parts(tmp_path):
    stores.save_table(str(tmp_path), 0, np.array([9, 3], np.uint64), n=np.array([90, 30]))
    stores.save_table(str(tmp_path), 1, np.array([4], np.uint64), n=np.array([40]))
    keys, parts = np.array([3, 4, 4, 5, 9], np.uint64), np.array([0, 0, 1, 2, 0])
    assert stores.look_up(str(tmp_path), parts, keys, "n")[0].tolist() == [30, 0, 40, 0, 90]
