"""Document fingerprints that follow the order of a text: Order MinHash.

The words of a text in overlapping pairs are its k-mers. Equal k-mers are
numbered by occurrence, so that repetition counts. Of all numbered k-mers those
with the smallest hashes are selected, put back into the order of the text,
and hashed with their successor. The resulting tuples agree between two texts
where both contain the same selected k-mers in the same order, as texts a small
edit distance apart do; moving a passage changes tuples, which a plain MinHash
would not notice.

Words end at white space. Scripts that put no spaces between words are split into
characters, and very long words after certain characters, so that an edit changes
the k-mers around it alone there too.

Everything is built from Spark's own functions. A k-mer and its place share a
number of 64 bits, 33 for the hash and 31 for the place, which is enough for the
longest text that Spark can hold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Selected k-mers of a text, and so the most tuples of its fingerprint.
SELECTED = 64
#: A character of a script without spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Characters of a word that stay together however long it is.
WHOLE_WORD = 64
_LONG = rf"[^ ]{{{WHOLE_WORD}}}"
_WORD_ENDS = (
    rf"(?<={UNSPACED})(?=[^ ])|(?<=[^ ])(?={UNSPACED})|(?<={_LONG}[aeiouAEIOU05\p{{Punct}}])(?=[^ ])"
)
_PLACE_BITS = 31
_PLACE = (1 << _PLACE_BITS) - 1
#: Documents sorted in one task.
BUCKET_ROWS = 2000
MOST_BUCKETS = 4096


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _hash_of(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, _PLACE_BITS)


def _pack(hashed: Column, place: Column) -> Column:
    return F.shiftleft(hashed, _PLACE_BITS).bitwiseOR(place.cast("long").bitwiseAND(F.lit(_PLACE)))


def words_of(text: Column) -> Column:
    """The words of a text in order, an array; a null text counts as empty."""
    spaced = _let(
        F.translate(F.coalesce(text, F.lit("")), "\t\n\r", "   "),
        lambda t: F.when(t.rlike(f"{UNSPACED}|{_LONG}"), F.regexp_replace(t, _WORD_ENDS, " ")).otherwise(t),
    )
    return F.split(spaced, " ")


def order_minhash(text: Column, selected: int = SELECTED) -> Column:
    """The tuples of a text's fingerprint in text order, an array of 32-bit numbers; a null text counts as empty."""

    def pairs(words: Column) -> Column:
        following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
        return F.zip_with(words, following, lambda a, b: F.xxhash64(a, b))

    def numbered(by_hash: Column) -> Column:
        """Sorted (k-mer, place) numbers to (hash of k-mer and occurrence, place) numbers."""
        count = F.size(by_hash)
        opens = F.filter(
            F.sequence(F.lit(0), count - 1),
            lambda i: (i == 0) | (_hash_of(by_hash[i]) != _hash_of(by_hash[F.greatest(i - 1, F.lit(0))])),
        )

        def runs(first: Column) -> Column:
            after = F.concat(F.slice(first, 2, F.size(first)), F.array(count))
            return F.zip_with(
                first,
                after,
                lambda a, b: F.transform(
                    F.sequence(a, b - 1), lambda i: _pack(F.xxhash64(_hash_of(by_hash[a]), i - a), by_hash[i])
                ),
            )

        return F.flatten(_let(opens, runs))

    def tuples(in_order: Column) -> Column:
        """Neighbours of the selected k-mers, each (place, hash), to one hash each."""
        following = F.slice(in_order, 2, F.greatest(F.size(in_order), F.lit(1)))
        return F.zip_with(
            in_order,
            following,
            lambda a, b: F.shiftrightunsigned(F.xxhash64(a["kmer"], b["kmer"]), 32),
        )

    kmers = _let(words_of(text), pairs)
    by_hash = F.sort_array(F.transform(kmers, _pack))
    smallest = F.slice(F.sort_array(_let(by_hash, numbered)), 1, selected)
    placed = F.transform(
        smallest,
        lambda e: F.struct(e.bitwiseAND(F.lit(_PLACE)).alias("place"), _hash_of(e).alias("kmer")),
    )
    return _let(F.sort_array(placed), tuples)


def as_text(tuples: Column) -> Column:
    """A fingerprint as eight hexadecimal digits for each tuple."""
    return F.lower(F.array_join(F.transform(tuples, lambda t: F.lpad(F.hex(t), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """The share, 0 to 1, of the different tuples of two fingerprints that both have."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def _bucket(doc_id: Column, bounds: list[int], first: int = 0) -> Column:
    """How many of the ascending ``bounds`` are at most ``doc_id``, by halving."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(doc_id < bounds[middle], _bucket(doc_id, bounds[:middle], first)).otherwise(
        _bucket(doc_id, bounds[middle + 1 :], first + middle + 1)
    )


def with_next_text(docs: DataFrame) -> tuple[DataFrame, Window]:
    """(doc_id, text, next_text, is_copy) and the window in which a row's successor follows it.

    Documents are ordered by id, null first, then by a hash of their text; the
    first follows the last. They are sorted in buckets of neighbouring ids. A
    copy of each bucket's first document closes the bucket before it, so every
    text moves once and no task sees the whole order.
    """
    ids = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    buckets = min(max(ids.count() // BUCKET_ROWS, 1), MOST_BUCKETS)
    shares = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(ids.select(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or [])) if shares else []
    bucket = F.when(F.col("doc_id").isNull(), 0).otherwise(_bucket(F.col("doc_id"), bounds)).cast("int")
    firsts = {
        r["bucket"]: r["first"]
        for r in ids.groupBy(bucket.alias("bucket")).agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).collect()
    }
    used = sorted(firsts)
    before = {b: used[i - 1] for i, b in enumerate(used)}

    def by_bucket(values: list, kind: str) -> Column:
        return F.array(*(F.lit(v) for v in values)).cast(f"array<{kind}>")[F.col("bucket")]

    every = range(len(bounds) + 1)
    is_first = F.col("doc_id").eqNullSafe(
        by_bucket([firsts[b]["doc_id"] if b in firsts else None for b in every], "long")
    ) & (F.col("text_hash") == by_bucket([firsts[b]["text_hash"] if b in firsts else None for b in every], "long"))
    own = F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("is_copy"))
    copy = F.struct(by_bucket([before.get(b) for b in every], "int").alias("bucket"), F.lit(True).alias("is_copy"))
    placed = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), bucket.alias("bucket"))
        .select("doc_id", "text", "text_hash", F.inline(F.when(is_first, F.array(own, copy)).otherwise(F.array(own))))
    )
    order = Window.partitionBy("bucket").orderBy("is_copy", "doc_id", "text_hash")
    return placed.withColumn("next_text", F.lead("text").over(order)), order


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare.

    In the edited text the last quarter of the code points, rounded down, is
    replaced by as many from the start of the next document, or by all of it.
    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, the likeness to the edited text and to the next
    document. Null texts count as empty.
    """
    rows, order = with_next_text(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    count = F.char_length("text")
    replaced = F.floor(count / 4).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), count - replaced),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), replaced),
    )
    prints = rows.select(
        "doc_id", "bucket", "is_copy", "text_hash", count.cast("long").alias("n_chars"),
        order_minhash(F.col("text")).alias("own"), edited.alias("edited"),
    ).select(
        "doc_id", "bucket", "is_copy", "text_hash", "n_chars", "own",
        F.sha2("edited", 256).alias("edited_sha256"), order_minhash(F.col("edited")).alias("changed"),
    )
    return (
        prints.withColumn("next", F.lead("own").over(order))
        .where("not is_copy")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text(F.col("own")).alias("fingerprint"),
            as_text(F.col("changed")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("changed")).alias("near_edited"),
            likeness(F.col("own"), F.col("next")).alias("near_next"),
        )
    )
