"""Removing lines that nearly repeat an earlier line, by an exact set-similarity join.

Lines are sets of words, separated by ASCII white space. Two sets match when their Jaccard similarity
reaches a threshold. Words are ordered by rarity, and two sets can only match if they share a word
among the first few of each (the prefix), so lines are joined on those words alone. Sizes, the word's
positions in both sets and a few bits that describe each whole set rule out most of the rest, and the
remaining pairs are verified over their texts. A line goes when an earlier line (by document, then
line number) matches it; both are taken from the input, so a removed line still removes later ones.

One earlier match is enough. Each line is therefore first compared with the nearest of a few early lines
that share two neighbouring prefix words with it, which settles most of a family in one comparison a line.
Only lines still without a match are searched for in full.

Nulls and odd rows: a null text has no lines and stays null; lines without words are always kept; a
null key comes before all others; documents that share a key are told apart by their texts, and those
equal in both count as one document and get the same removals; an empty table gives no rows. Only the
key and text columns are read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.sources.scratch import stored

SIMILARITY = 0.8
RARITY_SLOTS = 1 << 16
NEIGHBOURS = 4  # pairs of prefix words by which a line looks for its family
EARLY = 16  # early lines of a family from which the nearest one is compared
SPACE = " \t\n\x0b\f\r"


def _trimmed(line: Column | str) -> Column:
    return F.btrim(line, F.lit(SPACE))


def _words(line: Column | str) -> Column:
    return F.split(_trimmed(line), "[ \\t-\\r]+")


def _slot(word_hash: Column) -> Column:
    return F.pmod(word_hash, F.lit(RARITY_SLOTS)).cast("int")


def _rarity_table(rows: DataFrame) -> Column:
    """One number per slot of word hashes: how common its words are, as a rounded logarithm.

    The table has the same size for every corpus. Any fixed order of words gives the same
    matches; this one only makes them cheap to find.
    """
    words = rows.select(F.explode(_words("text")).alias("w"))
    counts = words.groupBy(_slot(F.xxhash64("w")).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    table = ["1"] * RARITY_SLOTS
    for row in counts.collect():
        table[row.slot] = str(min(127, 1 + int(2 * math.log2(row.n))))
    # Written as text, which Spark turns into an array once, when it plans the query.
    return F.split(F.lit(",".join(table)), ",").cast("array<long>")


def _word_set(line: Column, table: Column) -> Column:
    """The distinct words of a line as longs, rarest first: how common the slot is, then the hash."""

    def rank(word: Column) -> Column:
        common = F.get(table, _slot(word))
        return F.shiftleft(common, 56).bitwiseOR(F.shiftrightunsigned(word, 8))

    hashes = F.array_distinct(F.transform(_words(line), lambda w: F.xxhash64(w)))
    return F.sort_array(F.transform(hashes, rank))


def _prefix_size(size: Column, similarity: float) -> Column:
    return size - F.ceil(size * similarity - 1e-9).cast("int") + 1


def _marks(words: Column) -> Column:
    """64 bits of a set: each word flips the bit that the last bits of its hash name.

    Sets that differ in d words differ in at most d bits.
    """

    def flip(bits: Column, word: Column) -> Column:
        bit = word.bitwiseAND(F.lit(63)).cast("int")
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))

    return F.aggregate(words, F.lit(0).cast("long"), flip)


def _may_match(a_size: Column, b_size: Column, a_marks: Column, b_marks: Column, similarity: float) -> Column:
    """False only if the two sets cannot be alike, by their sizes and marks."""
    both = a_size + b_size
    shared = both * (similarity / (1 + similarity)) - 1e-9
    return (F.least(a_size, b_size) >= shared) & (F.bit_count(a_marks.bitwiseXOR(b_marks)) <= both - 2 * shared)


def _wide_marks(sets: DataFrame) -> DataFrame:
    """``id, size`` and 512 bits of each set, made as its marks are: in eight columns of 64."""
    words = sets.select("id", F.explode("set").alias("word")).select("id", F.xxhash64("word").alias("h"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("h").bitwiseAND(F.lit(63)).cast("int"))
    part = F.shiftright("h", 6).bitwiseAND(F.lit(7))
    return words.groupBy("id").agg(
        F.count(F.lit(1)).alias("size"), *[F.coalesce(F.bit_xor(F.when(part == i, bit)), F.lit(0)).alias(f"m{i}") for i in range(8)]
    )


def _family_firsts(classes: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: for set ``b`` the likeliest match among early sets of its neighbours.

    The sets that share two neighbouring prefix words are dealt into ``EARLY`` hands, and the earliest
    of each hand is tried: in a family whose members differ in many places, one set is like only some
    of the others. Marks tell which of them is nearest.
    """
    near = F.transform(
        F.sequence(F.lit(1), F.size("prefix") - 1),
        lambda i: F.xxhash64(F.get("prefix", i - 1), F.get("prefix", i)),
    )
    # Sets that share some of these pairs mostly share some of the smallest hashes, too.
    near = F.slice(F.sort_array(near), 1, NEIGHBOURS)
    placed = classes.where(F.size("prefix") > 1).select("id", "size", "marks", F.explode(near).alias("near"))
    met = placed.groupBy("near").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("near")
    placed = stored(placed.join(met, "near"), "line-families")
    hand = F.pmod(F.xxhash64("id"), F.lit(EARLY)).alias("hand")
    hands = placed.groupBy("near", hand).agg(F.min(F.struct("id", "size", "marks")).alias("a"))
    early = hands.groupBy("near").agg(F.collect_list("a").alias("early"))

    def earlier(a: Column) -> Column:
        return (a["id"] < F.col("id")) & _may_match(a["size"], F.col("size"), a["marks"], F.col("marks"), similarity)

    def distance(a: Column) -> Column:
        return F.struct(F.bit_count(a["marks"].bitwiseXOR(F.col("marks"))).alias("apart"), a["id"].alias("id"))

    nearest = F.array_min(F.transform(F.filter("early", earlier), distance))
    found = placed.join(early, "near").select(F.col("id").alias("b"), nearest.alias("a")).where("a is not null")
    return found.groupBy("b").agg(F.min("a").alias("a")).select("a.id", "b").toDF("a", "b")


def _candidates(classes: DataFrame, settled: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: sets that may match, the later of which is not ``settled``.

    The smaller set of a pair needs fewer prefix words than the larger one. Counted from the first word
    they share, both must have enough words left.
    """
    marked = classes.join(settled.select("id", F.lit(True).alias("done")), "id", "left").select(
        "id", "size", "marks", "prefix", F.col("done").isNull().alias("open")
    )
    less = F.col("size") - F.ceil(F.col("size") * (2 * similarity / (1 + similarity)) - 1e-9).cast("int") + 1
    words = [F.posexplode(p).alias("place", "word") for p in (F.slice("prefix", F.lit(1), less), F.col("prefix"))]
    small, large = (marked.select("id", "size", "marks", "open", w).alias(t) for t, w in zip("sl", words))
    order = (F.col("s.size") < F.col("l.size")) | ((F.col("s.size") == F.col("l.size")) & (F.col("s.id") < F.col("l.id")))
    later_open = F.when(F.col("s.id") < F.col("l.id"), F.col("l.open")).otherwise(F.col("s.open"))
    left = F.least(F.col("s.size") - F.col("s.place"), F.col("l.size") - F.col("l.place"))
    shared = (F.col("s.size") + F.col("l.size")) * (similarity / (1 + similarity)) - 1e-9
    alike = _may_match(F.col("s.size"), F.col("l.size"), F.col("s.marks"), F.col("l.marks"), similarity)
    return (
        small.join(large, (F.col("s.word") == F.col("l.word")) & order & later_open & (left >= shared) & alike)
        .select(F.least("s.id", "l.id").alias("a"), F.greatest("s.id", "l.id").alias("b"))
        .distinct()
    )


def _same_document() -> Column:
    """Joins texts (``of, sign``) with what was found in them."""
    return F.col("of").eqNullSafe(F.col("key")) & (F.col("sign") == F.col("text_sign"))


def _verified(pairs: DataFrame, classes: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """The later sets (``id``) of the pairs whose whole sets of words are alike."""
    ends = pairs.select(F.col("a").alias("id")).unionAll(pairs.select("b")).distinct()
    wanted = (
        classes.join(ends, "id", "left_semi")
        .groupBy("key", "text_sign")
        .agg(F.collect_list(F.struct("line", "id")).alias("wanted"))
    )
    wanted = stored(wanted, "lines-wanted")
    found = rows.join(wanted, _same_document()).select("wanted", F.split("text", "\n").alias("parts"))
    words = F.transform("wanted", lambda w: F.struct(w["id"].alias("id"), F.get("parts", w["line"]).alias("words")))
    sets = found.select(F.inline(words)).select("id", F.array_distinct(_words("words")).alias("set"))
    sets = stored(sets, "line-words")
    # Long lines fill the 64 bits of their marks; more bits tell them apart without moving their words.
    marks = stored(_wide_marks(sets), "line-marks")
    columns = marks.columns[1:]
    for t in "ab":
        pairs = pairs.join(marks.toDF(t, *[f"{t}_{c}" for c in columns]), t)
    apart = sum(F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in columns[1:])
    both = F.col("a_size") + F.col("b_size")
    pairs = stored(pairs.where(apart <= both * ((1 - similarity) / (1 + similarity)) + 1e-9).select("a", "b"), "line-pairs")
    for t in "ab":
        pairs = pairs.join(sets.toDF(t, f"{t}_set"), t)
    common = F.size(F.array_intersect("a_set", "b_set"))
    alike = common >= (F.size("a_set") + F.size("b_set") - common) * similarity - 1e-9
    return stored(pairs.where(alike).select(F.col("b").alias("id")).distinct(), "lines-alike")


def drop_similar_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """``key, n_lines, removed_lines`` (line numbers from 0) and the remaining ``text`` per row."""
    rows = docs.select(F.col(key).alias("of"), F.col(text).alias("text"), F.xxhash64(text).alias("sign"))
    table = _rarity_table(rows)
    lines = rows.select("of", "sign", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    sets = lines.where(_trimmed("words") != "").select(
        F.col("of").alias("key"), F.col("sign").alias("text_sign"), "line", _word_set(F.col("words"), table).alias("set")
    )
    size = F.size("set")
    # Half as long, the words of the prefixes still find every match; pairs are verified anyway.
    prefix = F.transform(F.slice("set", F.lit(1), _prefix_size(size, similarity)), lambda w: F.hash(w))
    described = sets.select(
        "key",
        "text_sign",
        "line",
        F.xxhash64("set").alias("name"),
        size.alias("size"),
        _marks(F.col("set")).alias("marks"),
        prefix.alias("prefix"),
    )
    described = stored(described, "line-sets")

    # Equal sets are one class, named by its hash and size; its first line stands for it. The classes
    # are numbered in the order of their first lines.
    at = ["key", "text_sign", "line"]
    first = described.groupBy("name", "size").agg(F.min(F.struct(*at, "marks", "prefix")).alias("f"))
    classes = first.select("name", "size", "f.*").orderBy(F.col("key").asc_nulls_first(), "text_sign", "line")
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()), "line-classes")
    # A set can only match another one if its size leaves room for a difference.
    joined = classes.where(F.col("size") + 1 <= F.col("size") / similarity + 1e-9)
    pairs = stored(_family_firsts(joined, similarity), "line-pairs")
    settled = _verified(pairs, classes, rows, similarity)
    pairs = stored(_candidates(joined, settled, similarity), "line-pairs")
    near = settled.unionAll(_verified(pairs, classes, rows, similarity))

    firsts = classes.join(near.withColumn("near", F.lit(True)), "id", "left").select(
        "name", "size", F.struct(*at).alias("first"), F.col("near").isNotNull().alias("near")
    )
    gone = described.select("name", "size", *at).join(firsts, ["name", "size"])
    gone = gone.where(F.col("near") | ~F.struct(*at).eqNullSafe(F.col("first")))
    gone = stored(gone.groupBy("key", "text_sign").agg(F.array_sort(F.collect_set("line")).alias("removed")), "lines-removed")

    kept = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("removed_lines"))
    return (
        rows.join(gone, _same_document(), "left")
        .select(
            "of",
            "text",
            F.split("text", "\n").alias("parts"),
            F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
        )
        .select(
            F.col("of").alias(key),
            F.when(F.col("text").isNull(), 0).otherwise(F.size("parts")).alias("n_lines"),
            "removed_lines",
            F.when(F.size("removed_lines") == 0, F.col("text"))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get("parts", i)), "\n"))
            .alias("text"),
        )
    )
