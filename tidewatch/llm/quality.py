"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once for each document. The ledger has the measurements and one number in
which bit k says that rule k failed. Policies are named sets of rules, so a new version of a policy,
or the question what one rule costs, is a bit operation over the ledger and not a new pass over texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules in the order of their bits: the condition on the measurements under which a text fails.
#: Only append; ledgers that are stored rely on the order.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
#: Rules that each version of the policy applies.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "symbols", "repeated_lines", "short_words", "long_words"),
    # Without repeated lines: nearly all that fail nothing else are good texts under a long notice.
    3: ("few_words", "repeated_words", "symbols", "short_words", "long_words"),
}
BASE_POLICY, CURRENT_POLICY = 1, 3
#: Words in a window; a power of two.
WINDOW = 8
_SPACE = "[ \\x09-\\x0D]+"


def mask(version: int) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _joined(width: int):
    """Hashes of windows of twice the ``width``, each from those of its halves."""
    def use(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - width, F.lit(0))
        return F.zip_with(F.slice(halves, 1, count), F.slice(halves, width + 1, count), lambda x, y: F.xxhash64(x, y))
    return use


def _repeated_words(words: Column) -> Column:
    """Words in windows of ``WINDOW`` words that are there twice or more."""
    windows, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < WINDOW:
        windows, width = _let(windows, _joined(width)), width * 2

    def covered(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        same = lambda x, y: F.coalesce(x["g"] == y["g"], F.lit(False))
        twice = _let(ordered, lambda o: F.transform(
            F.filter(o, lambda x, k: same(F.get(o, k - 1), x) | same(F.get(o, k + 1), x)), lambda x: x["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(F.sort_array(twice), start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")), lambda a: a["n"])

    return _let(windows, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))


def quality_ledger(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measurements of its text and ``failed``, the bits of the rules it fails.

    Words are runs of characters other than ASCII white space; lines end at line feeds. Measured are
    ``n_words, word_chars, n_symbols, n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier
    one) and ``n_repeat_words`` (in word windows found twice). All are 0 for a null or empty text.
    Repeated rows are measured each; an empty table gives an empty ledger; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\x09-\\x0D]"))
    rows = documents.select("doc_id", text.alias("text")).select(
        "doc_id", F.length(F.regexp_replace("text", _SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d"))).alias("lines"),
        _let(F.array_remove(F.split("text", _SPACE), ""), lambda w: F.struct(
            F.size(w).alias("n"), _repeated_words(w).alias("r"))).alias("words"))
    measured = rows.select(
        "doc_id", F.col("words.n").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.col("lines.n").cast("long").alias("n_lines"),
        (F.col("lines.n") - F.col("lines.d")).cast("long").alias("n_dup_lines"),
        F.col("words.r").cast("long").alias("n_repeat_words"))
    bits = [F.when(F.expr(rule), 1 << k).otherwise(0) for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]))


def passes(version: int) -> Column:
    """Whether a ledger row passes a version of the policy."""
    return F.col("failed").bitwiseAND(mask(version)) == 0


def ablations(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy, how many documents fail it and how many fail nothing else of it."""
    own = F.col("failed").bitwiseAND(mask(version))
    bit = {rule: 1 << k for k, rule in enumerate(RULES) if rule in POLICIES[version]}
    sums = ledger.agg(*[F.count_if(test).alias(f"{kind}_{rule}") for rule, b in bit.items() for kind, test in
                        (("all", own.bitwiseAND(b) != 0), ("only", own == b))])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"all_{r}").alias("n_failed"), F.col(f"only_{r}").alias("n_only"))
        for r in bit])))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """The ledger of all ``documents`` with the verdicts of the base policy and the current one."""
    ledger = quality_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes(BASE_POLICY)).alias("base_failed"), passes(CURRENT_POLICY).alias("kept"), "failed")
