"""Quality rules as a ledger: measure every text once, keep one failure bit per rule.

``rule_ledger`` evaluates all rules in one pass and stores the measurements together with a
bitmask of failed rules. A policy is a named, versioned set of rules; applying one, or asking
what each rule costs, only looks at the bits and never reads a text again.

Nulls and odd rows: a null text has no words and fails ``too_few_words``; a null key stays null;
repeated rows are judged each on its own; an empty table gives an empty ledger. Only the key and
text columns are read, so other columns cannot clash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words",
]

# SQL conditions under which a text fails, one bit per rule in this order. Append new rules at
# the end: stored ledgers keep their bits.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "10 * n_symbols > 3 * n_words",
    "shouting": "2 * n_upper > word_chars",
    "repeated_lines": "10 * n_dup_lines > 6 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}
RULE_NAMES = list(RULES)


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a text passes when it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULE_NAMES.index(r) for r in self.rules)


BASE = Policy("base", 1, ("too_few_words", "repeated_phrases"))
PROSE = Policy("prose", 1, tuple(RULE_NAMES))


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \\t-\\r]+")).otherwise(
        F.array().cast("array<string>")
    )


def _windows(words: Column, n: Column, bits: Column) -> Column:
    """The three-word windows of a text as sorted longs: hash above, position in the low bits."""
    hashed = F.transform(
        words,
        lambda w, i: F.call_function(
            "shiftleft", F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), bits
        ).bitwiseOR(i.cast("long")),
    )
    return F.sort_array(F.slice(hashed, F.lit(1), F.greatest(n - 2, F.lit(0)).cast("int")))


def _repeated_positions(windows: Column, bits: Column) -> Column:
    """Positions of the windows that occur more than once: equal ones are neighbours."""

    def same(x: Column, y: Column) -> Column:
        return F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0

    found = F.filter(
        windows,
        lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)),
    )
    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(low)))


def _covered(positions: Column) -> Column:
    """Words inside any of the three-word windows at these sorted positions."""
    spans = F.transform(
        positions,
        lambda p, i: F.coalesce(F.least(F.get(positions, i + 1) - p, F.lit(3)), F.lit(3)),
    )
    return F.aggregate(spans, F.lit(0).cast("long"), lambda a, x: a + x)


def _judge(docs: DataFrame, carried: Column, text: str) -> DataFrame:
    """``carried`` beside the measurements of every text and its failed rules."""
    rows = docs.select(carried.alias("row"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    rows = rows.withColumn("w", _words(F.col("t"))).withColumn("n_words", F.size("w").cast("long"))
    # Enough bits for a position; a column of its own, so that it is computed once a text, and
    # never null, so that the windows sort as plain longs.
    bits = F.coalesce(F.ceil(F.log2(F.col("n_words") + 1)).cast("int"), F.lit(0))
    rows = rows.withColumn("bits", bits)
    lines = F.filter(F.split("t", "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)
    rows = rows.select(
        "row",
        "n_words",
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("t", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        lines.alias("lines"),
        "bits",
        _windows(F.col("w"), F.col("n_words"), F.col("bits")).alias("windows"),
    )
    rows = rows.select(
        "*",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_positions(F.col("windows"), F.col("bits")).alias("positions"),
    ).withColumn("n_repeat_words", _covered(F.col("positions")))
    # Adds nothing to the bits, but Spark does not move filters below a row number. It would
    # otherwise copy all measurements into each filter on the verdict, many times over.
    failed = F.monotonically_increasing_id().bitwiseAND(F.lit(0).cast("long"))
    for bit, broken in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(broken), F.lit(1 << bit).cast("long")).otherwise(0))
    return rows.select("row", *MEASURES, failed.alias("failed"))


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, the measurements and ``failed``, a bitmask over the rules."""
    return _judge(docs, F.col(key), text).withColumnRenamed("row", key)


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a ledger row passes ``policy``."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def apply_policy(ledger: DataFrame, policy: Policy) -> DataFrame:
    """The ledger with ``base_failed`` and the policy's verdict ``kept``."""
    base_failed = ~passes(BASE)
    return ledger.select(
        "*", base_failed.alias("base_failed"), (~base_failed & passes(policy)).alias("kept")
    )


def rule_ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: texts that fail it, and texts that would pass without it.

    The ledger is first counted per distinct bitmask, so the rules are compared over at most
    two to the number of rules rows.
    """
    masks = ledger.groupBy(
        F.col("failed").bitwiseAND(F.lit(policy.mask).cast("long")).alias("bits")
    ).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << RULE_NAMES.index(r)).cast("long").alias("bit")) for r in policy.rules])
    )
    each = masks.select("bits", "n", rules.alias("r")).select("bits", "n", "r.rule", "r.bit")
    fails = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(fails, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
    )


def keep_good(docs: DataFrame, policy: Policy = PROSE, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes ``policy``, with all their columns, in one pass."""
    judged = _judge(docs, F.struct(*[docs[c] for c in docs.columns]), text)
    strict = Policy(policy.name, policy.version, tuple({*BASE.rules, *policy.rules}))
    return judged.where(passes(strict)).select("row.*")
