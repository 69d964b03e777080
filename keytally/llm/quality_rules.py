"""Quality rules kept as a ledger of bits, apart from the policies that use them.

Every rule is evaluated once for each document.  The ledger stores the measurements and
one number whose bit N is set if rule N failed.  A policy is a mask of the rules that
reject a document, so a new policy, or the question what a rule costs, needs only the
ledger and bitwise operations, never the texts again.

Everything here is built-in column functions.

Defined results for odd input: a null text has no words and fails the first rule; rows
that repeat a document are judged alike; an empty table gives an empty ledger; columns
other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.common import WHITESPACE, documents, text_or_empty

SYMBOLS = r"[#*$%&|<>]"
SPACE_RUN = r"[\x20\x09-\x0D]+"

#: Rules by name, in the order of their bits; each holds where a document fails.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "many_symbols": lambda: 10 * F.col("n_symbols") > 3 * F.col("n_words"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 60 * F.col("n_lines"),
    "shouting": lambda: 100 * F.col("n_capitals") > 50 * F.col("word_chars"),
    "odd_word_length": lambda: ~(F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words"))),
}
#: Rules that reject a document, by version of the policy.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_words"),
    2: tuple(RULES),
}
BASE_POLICY, LATEST_POLICY = 1, 2


def policy_mask(version: int) -> int:
    """The bits of the rules that a policy uses."""
    return sum(1 << bit for bit, name in enumerate(RULES) if name in POLICIES[version])


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more, the first included."""
    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def covered(places: Column) -> Column:
        # A window adds three words, or fewer if the next one begins before it ends.
        steps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def places(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(pairs, lambda s: F.filter(s, lambda x, i: x["h"].eqNullSafe(F.get(s, i - 1)["h"])
                                               | x["h"].eqNullSafe(F.get(s, i + 1)["h"])))
        return F.sort_array(F.transform(again, lambda x: x["i"]))

    return _let(words, lambda w: _let(windows(w), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_let(places(h), covered))))


def measurements(text: Column) -> Column:
    """What the rules look at, as one struct."""
    words = F.array_remove(F.split(text, SPACE_RUN), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != "")
    line_counts = _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))

    def measure(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            line_counts.alias("lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"))

    return _let(words, measure)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measurements, and failed_rules, a bit per rule."""
    found = docs.select("doc_id", F.explode(F.array(measurements(text_or_empty()))).alias("m"))
    measured = found.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols",
        (F.col("m.lines.all") - F.col("m.lines.distinct")).cast("long").alias("n_dup_lines"),
        "m.n_repeat_words", F.col("m.lines.all").cast("long").alias("n_lines"), "m.n_capitals")
    bits = [F.when(failed(), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, failed in enumerate(RULES.values())]
    return measured.withColumn("failed_rules", sum(bits[1:], bits[0]))


def passes(version: int) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version))) == 0


def rule_costs(ledger: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that fail it alone, which
    the policy would keep without the rule."""
    used = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(version)))
    counts = ledger.groupBy(used.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).alias("bit"))
                                for bit, name in enumerate(RULES) if name in POLICIES[version]])).alias("r")
    return (counts.select("failed", "n", rules).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone")))


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger of the documents table with the verdicts of the base and latest policies."""
    return rule_ledger(documents(spark, base_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"), passes(LATEST_POLICY).alias("kept"),
        "n_lines", "n_capitals", "failed_rules")
