"""Document fingerprints that notice the order of words: Order MinHash in SQL expressions.

A document's runs of ``words_each`` words are hashed, repeated ones together with the number
of their occurrence, and dealt to ``BINS`` bins.  In each bin the two smallest count; they
are put back in text order and hashed as a pair.  Documents alike in edit distance share such pairs, while the
same words in another order do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 64
BIN_SHIFT = 58
POSITION = (1 << 30) - 1
LOWEST = -(1 << 63)


def add_fingerprint(df: DataFrame, text: str, name: str, words_each: int = 3) -> DataFrame:
    """``df`` with the fingerprint of column ``text``: an array of at most ``BINS`` longs.

    Each keeps its bin in the top six bits.  Texts of fewer words count as one run; texts
    without words have an empty fingerprint.
    """
    words, runs, starts, numbered, picked = (f"{name}_{x}" for x in ("words", "runs", "starts", "numbered", "picked"))
    df = df.withColumn(words, F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != ""))
    last = F.greatest(F.size(words) - words_each, F.lit(0))
    # Sorting compares bin, then hash, then position: occurrences of a run stay in text order.
    run = lambda i: F.xxhash64(*(F.get(F.col(words), i + k) for k in range(words_each))).bitwiseAND(F.lit(~POSITION)).bitwiseOR(i.cast("long"))
    df = df.withColumn(runs, F.when(F.size(words) == 0, F.array().cast("array<long>")).otherwise(F.sort_array(F.transform(F.sequence(F.lit(0), last), run)))).drop(words)
    hash_of = lambda x: x.bitwiseAND(F.lit(~POSITION))
    is_first = lambda x, i: (i == 0) | (hash_of(F.get(F.col(runs), F.greatest(i - 1, F.lit(0)))) != hash_of(x))
    df = df.withColumn(starts, F.array_compact(F.transform(runs, lambda x, i: F.when(is_first(x, i), i))))

    def again(start: Column, i: Column) -> Column:
        """The further occurrences of the run whose first is at ``start``, each with a hash of its own."""
        end = F.coalesce(F.get(F.col(starts), i + 1), F.size(runs))
        occurrence = lambda at: hash_of(F.xxhash64(hash_of(F.get(F.col(runs), at)), at - start)).bitwiseOR(F.get(F.col(runs), at).bitwiseAND(F.lit(POSITION)))
        return F.when(end > start + 1, F.transform(F.sequence(start + 1, end - 1), occurrence))

    df = df.withColumn(numbered, F.sort_array(F.concat(F.filter(runs, is_first), F.flatten(F.array_compact(F.transform(starts, again)))))).drop(runs, starts)
    bin_of = lambda x: F.shiftright(x, BIN_SHIFT)
    df = df.withColumn(picked, F.filter(numbered, lambda x, i: (i < 2) | (bin_of(F.get(F.col(numbered), F.greatest(i - 2, F.lit(0)))) != bin_of(x)))).drop(numbered)

    def pair(x: Column, i: Column) -> Column:
        mate = F.get(F.col(picked), i + 1)
        mate = F.when(bin_of(mate) == bin_of(x), mate)
        first_is_first = mate.isNull() | (x.bitwiseAND(F.lit(POSITION)) < mate.bitwiseAND(F.lit(POSITION)))
        one, two = x.bitwiseAND(F.lit(~POSITION)), F.coalesce(mate.bitwiseAND(F.lit(~POSITION)), F.lit(0))
        mixed = F.when(first_is_first, F.xxhash64(one, two)).otherwise(F.xxhash64(two, one))
        starts = (i == 0) | (bin_of(F.get(F.col(picked), F.greatest(i - 1, F.lit(0)))) != bin_of(x))
        return F.when(starts, F.shiftleft(bin_of(x), BIN_SHIFT).bitwiseOR(F.shiftrightunsigned(mixed, 64 - BIN_SHIFT)))

    return df.withColumn(name, F.array_compact(F.transform(picked, pair))).drop(picked)


def likeness(a: str, b: str) -> Column:
    """The share of the bins used by either fingerprint in which both hold the same pair; both empty: 1."""
    bins = F.size(F.array_distinct(F.transform(F.concat(a, b), lambda x: F.shiftright(x, BIN_SHIFT))))
    return F.when(bins == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / bins)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hex digits."""
    return F.array_join(F.transform(fingerprint, F.hex), "")


def with_next_text(docs: DataFrame, ranges: int | None = None) -> tuple[DataFrame, Window]:
    """``docs`` (doc_id, text) with ``next_text`` of the next smaller doc_id; after the smallest comes the largest.

    Returns the window that yields further columns of the next document, too; rows where
    ``copy`` is true only serve as someone's next and are to be dropped after use.  Ids are
    dealt to ranges that end at existing ids, so the next document of each range's smallest
    is known beforehand and is copied there.  Null ids count as the smallest; equal ids
    follow each other by text.  By default a range holds about 8,000 documents, and more where
    that would take over 4,096 ranges, as every id is held against all limits.
    """
    ranges = ranges or min(max(64, docs.count() // 8000), 4096)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("order"))
    ends = rows.select(F.percentile_approx("order", [i / ranges for i in range(1, ranges + 1)], 100 * ranges), F.max("order")).first()
    limits = sorted({*(ends[0] or []), *([] if ends[1] is None else [ends[1]])})
    table = F.array(*map(F.lit, limits)).cast("array<long>")
    own = F.size(F.filter(table, lambda x: x < F.col("order")))
    index = F.array_position(table, F.col("order"))
    # The document that ends range i follows the smallest of range i + 1; the last one follows that of range 0.
    both = rows.withColumn("range", F.explode(F.when(index > 0, F.array(own, -(index % len(limits)).cast("int") - 1)).otherwise(F.array(own)))) if limits else rows.withColumn("range", F.lit(0))
    both = both.withColumn("copy", F.col("range") < 0).withColumn("range", F.when(F.col("copy"), -F.col("range") - 1).otherwise(F.col("range")))
    window = Window.partitionBy("range").orderBy("copy", F.desc("order"), "text")
    return both.withColumn("next_text", F.lead("text").over(window)), window


def fingerprints_of_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited text and of the next document.

    The edit replaces the last half of the characters by the first ones of the next
    document.  Returns doc_id, n_chars, edited_text, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness from 0 to 1).  Null texts count as empty.
    """
    rows, window = with_next_text(docs)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("n_chars", F.char_length("text")).withColumn("edited_text", F.coalesce(edited, "text")).drop("next_text")
    rows = add_fingerprint(add_fingerprint(rows, "text", "own"), "edited_text", "edited")
    rows = rows.withColumn("next", F.lead("own").over(window)).where(~F.col("copy"))
    return rows.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_text", as_text("own").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"), likeness("own", "edited").alias("near_edited"), likeness("own", "next").alias("near_next"))
