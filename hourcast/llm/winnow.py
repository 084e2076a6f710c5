"""Document fingerprints by winnowing over word k-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import SPACES, running_totals, stored

#: log2 of the words in a gram and of the grams in a window.
GRAM_STEPS, WINDOW_STEPS = 2, 4
#: Low bits of a fingerprint entry, which hold the position from the end.
PLACE_BITS = 28


def winnowed(text: Column) -> Column:
    """The fingerprint of a text: an array of selected gram hashes.

    Every gram of 4 words gets a hash; of each window of 16 consecutive grams
    the smallest hash is kept, the rightmost of equal ones. Two texts that
    share a passage of at least 19 words therefore share an entry's hash. An
    entry holds 35 bits of hash above 28 bits of 2^28 - 1 - position, so the
    smallest entry of a window is also the rightmost of ties. Texts of fewer
    words have one gram or window of what there is; NULL counts as empty.
    """
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)), "[ \t-\r]+")

    def joined(values: Column, by: int, join) -> Column:
        """Each value joined with the one ``by`` places on, if there is one."""
        return _let(values, lambda a: F.zip_with(a, F.slice(a, by + 1, F.greatest(F.size(a), F.lit(1))), join))

    whole = lambda a, span: F.slice(a, 1, F.greatest(F.size(a) - (span - 1), F.lit(1)))
    grams = F.transform(words, lambda w: F.xxhash64(w))
    for step in range(GRAM_STEPS):
        grams = joined(grams, 2**step, lambda x, y: F.xxhash64(x, y))
    last = 2**PLACE_BITS - 1
    coded = F.transform(
        _let(grams, lambda a: whole(a, 2**GRAM_STEPS)),
        lambda h, i: F.shiftleft(F.shiftrightunsigned(h, PLACE_BITS + 1), PLACE_BITS).bitwiseOR((F.lit(last) - i % last).cast("long")),
    )
    for step in range(WINDOW_STEPS):
        coded = joined(coded, 2**step, lambda x, y: F.least(x, y))
    return F.array_distinct(_let(coded, lambda a: whole(a, 2**WINDOW_STEPS)))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def likeness(a: Column, b: Column) -> Column:
    """Share of hashes two fingerprints have in common, 0 to 1."""
    hashes = lambda f: F.transform(f, lambda x: F.shiftright(x, PLACE_BITS))
    return _let(F.array(hashes(a), hashes(b)), lambda p: F.size(F.array_intersect(p[0], p[1])) / F.size(F.array_union(p[0], p[1])))


def printed(fingerprint: Column) -> Column:
    """The entries as hexadecimal numbers, for storage and comparison."""
    return F.array_join(F.transform(fingerprint, lambda x: F.hex(x)), " ")


def neighbours(docs: DataFrame) -> DataFrame:
    """For each distinct ``key`` of ``docs(key, text)`` the one it follows in
    descending order, with the length of that one's text and its number of
    rows. The largest key follows the smallest."""
    ids = docs.groupBy("key").agg(F.min(F.char_length("text")).alias("n_chars"), F.count("*").alias("copies")).withColumn("one", F.lit(1))
    ranked = stored(running_totals(ids, ["key"], "one").select("key", "n_chars", "copies", F.col("before").alias("place")), "ranks")
    above = F.pmod(F.col("place") + 1, F.lit(max(ranked.count(), 1)))
    # A hash is never NULL. Files do not keep that, and without it a join would
    # take these keys for another type and deal all texts anew.
    ranked = ranked.withColumn("key", F.struct("key.doc_id", F.coalesce("key.text_hash", F.lit(0).cast("long")).alias("text_hash")))
    return ranked.select("key", above.alias("place")).join(
        ranked.select("place", F.col("key").alias("before_key"), F.col("n_chars").alias("before_chars"), F.col("copies").alias("before_copies")), "place"
    ).drop("place")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, to measure
    how the likeness of fingerprints follows a known change of half a text.

    The edit replaces the last half of the characters (rounded down) by as
    many from the start of the next document in descending ``doc_id`` order.
    ``near_edited`` and ``near_next`` are the likeness to the edited text and
    to the next document. NULL text counts as empty. NULL ids come last in the
    order, and texts of one id in the order of their hashes. Rows that repeat
    both id and text have one place in it, and each gets the same result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # As fields of a struct, NULL ids are equal to each other in joins.
    docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), "text")
    # Both joins read the same columns of this, so that texts are shuffled once.
    once = docs.groupBy("key").agg(F.first("text").alias("text"))
    routed = once.join(neighbours(docs), "key")
    sent = routed.select(
        F.col("before_key").alias("key"), F.col("before_copies").alias("copies"),
        F.expr("left(text, before_chars div 2)").alias("head"),
        winnowed(F.col("text")).alias("next_marks"),
    )
    size = F.char_length("text")
    own = once.join(sent, "key").select(
        "key.doc_id", "copies", size.cast("long").alias("n_chars"), "next_marks", winnowed(F.col("text")).alias("marks"),
        F.concat(F.expr("left(text, char_length(text) - char_length(text) div 2)"), F.col("head")).alias("edited"),
    )
    marked = own.withColumn("edited_marks", winnowed(F.col("edited")))
    results = marked.select(
        "doc_id", "copies", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("marks")).alias("fingerprint"), printed(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )
    return results.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies", "copy")
