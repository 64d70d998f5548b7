"""Document quality by weak supervision: rules vote good, bad or abstain, and are weighed by how reliable they prove.

No rule alone decides, apart from two plain requirements (``base_failed``). Expectation-maximisation
over the counts of vote patterns estimates how often each rule is right when it votes, without any
labels, and a document is kept if the posterior probability that it is good is at least one half.
Everything is column expressions; the patterns are at most three to the power of the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripworks.llm.tables import read, stored, without
from tripworks.llm.voting import estimated_accuracies, posterior

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
START_GOOD = 0.8


#: Per rule: the measure it looks at, the value from which it votes bad, and the value up to which it
#: votes good. Without the latter it abstains below the former. Each kind of junk is seen by several rules,
#: as only votes that overlap tell reliable rules from others.
RULES = {
    "symbols": ("n_symbols / nullif(word_chars, 0)", 0.05, None),
    "marked_words": ("n_marked / nullif(n_words, 0)", 0.15, None),
    "non_letters": ("n_marks / nullif(word_chars, 0)", 0.12, 0.06),
    "capitals": ("n_capitals / nullif(word_chars, 0)", 0.3, None),
    "repeats": ("n_repeat_words / nullif(n_words, 0)", 0.35, None),
    "vocabulary": ("1 - n_distinct / nullif(n_words, 0)", 0.9, None),
    "lines": ("n_dup_lines / nullif(n_lines, 0)", 0.3, None),
    "sentences": ("abs(ln(12 * n_ends / nullif(n_words, 0)))", 2.5, 1.5),
}


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def _windows(words: Column) -> Column:
    """(hash, place) of every three-word window."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts the rules look at; a null text is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    found = docs.select("doc_id", text.alias("_text"), words.alias("_words"), lines.alias("_lines"))
    found = found.select("*", _windows(F.col("_words")).alias("_windows"))
    # Few texts repeat a window, so only those sort their windows.
    ordered = F.when(F.size(F.array_distinct(F.col("_windows.h"))) < F.size("_windows"), F.sort_array("_windows"))
    found = found.select("*", ordered.alias("_ordered"))
    same = lambda x, k: (x["h"] == F.get(F.col("_ordered"), k - 1)["h"]) | (x["h"] == F.get(F.col("_ordered"), k + 1)["h"])
    starts = F.sort_array(F.transform(F.filter("_ordered", lambda x, k: F.coalesce(same(x, k), F.lit(False))), lambda x: x["i"]))
    found = found.select("*", starts.alias("_starts"))
    covered = F.transform("_starts", lambda at, k: F.least(F.lit(3), F.coalesce(F.get(F.col("_starts"), k + 1) - at, F.lit(3))))
    return found.select(
        "doc_id",
        F.xxhash64("_text").alias("text_key"),
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_total(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").alias("n_lines"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("_text", F.lit("[#*$%&|<>!]+")).alias("n_marked"),
        F.regexp_count("_text", F.lit(r"[^\p{L}\x20\x09-\x0D]")).alias("n_marks"),
        (F.regexp_count("_text", F.lit(r"\p{L}[.!?](?![^\x20\x09-\x0D])")) + 0.5).alias("n_ends"),
        F.size(F.array_distinct("_words")).alias("n_distinct"))


def _votes() -> list[Column]:
    """1 for good, -1 for bad, 0 where a rule abstains."""
    return [F.coalesce(F.when(F.expr(measure) >= bad, -1).when(F.expr(measure) <= (-1 if good is None else good), 1), F.lit(0)).alias(name)
            for name, (measure, bad, good) in RULES.items()]


def judged(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its counts, ``base_failed``, posterior ``quality`` and ``kept``.

    A null text is empty; a text without words fails the base rules and makes all rules abstain that
    divide by its words. Repeated rows are judged alike, each on its own. No rows give no rows.
    """
    measures = stored(measured(docs), "measures")
    accuracy, good = estimated_accuracies(measures.select(*_votes()), list(RULES), START_GOOD)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (measures.select("*", *_votes()).withColumn("quality", posterior(accuracy, good))
            .select("doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality", *RULES))


def without_poor_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is judged good, with all their columns."""
    return without(docs, judged(docs).where("not kept"), "poor")


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts for a folder's documents."""
    return judged(read(spark, folder, "documents")).drop("text_key")
