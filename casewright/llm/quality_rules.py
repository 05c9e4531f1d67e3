"""Quality rules whose limits adapt to each language and source.

Fixed cutoffs reject good text from sources that merely write differently.
Here every document is measured once, the measures of each (language, source)
are summed up in mergeable quantile sketches, and a document is rejected when
one of its measures lies far outside what its own group shows.  The fewer
documents a source has, the more its whole language decides, and no source may
stray far from its language, however many bad texts it holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.llm.store import stored
from casewright.sources.tables import read_table

#: White space between words, and what a line needs to hold a word.
SPACE, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"
WINDOW_WORDS = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30


@dataclass(frozen=True)
class Measure:
    """A share per word or character; `least` is the spread that any group is allowed."""
    name: str
    value: Column
    least: float


def measures() -> list[Measure]:
    """Computed from the columns of `text_stats`; high values mean worse text."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return [Measure("symbols", F.col("n_symbols") / words, 0.08),
            Measure("capitals", F.col("n_capitals") / chars, 0.06),
            Measure("marks", F.col("n_marks") / words, 0.08),
            Measure("repeats", F.col("n_repeat_words") / words, 0.06),
            Measure("same_lines", F.col("n_dup_lines") / words, 0.03)]


def text_stats(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use, all from the whole text in JVM expressions.

    `n_repeat_words` counts the words that lie in an eight-word window found
    at least twice in the text.  Windows are compared by hash; only texts
    with a repeated window sort theirs to find which words they cover.  A null
    or empty text has zeros.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    docs = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE, -1)),
        "_lines": F.transform(lines, lambda line: F.xxhash64(line)),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
        "n_marks": F.length(F.regexp_replace(text, r"[^!?]+", "")).cast("long")})
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w))}).drop("_words", "_lines")
    n_windows = F.size("_hashes") - (WINDOW_WORDS - 1)
    starts = F.when(n_windows > 0, F.sequence(F.lit(1), n_windows)).otherwise(F.array().cast("array<int>"))
    docs = docs.withColumn("_windows", F.transform(
        starts, lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW_WORDS))))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumn("_sorted", F.when(repeated, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_hashes", "_windows")
    twice = F.filter("_sorted", lambda x, k: (x["h"] == F.get(F.col("_sorted"), k - 1)["h"])
                     | (x["h"] == F.get(F.col("_sorted"), k + 1)["h"]))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["i"])),
        F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n")),
        lambda at, i: F.struct(i.alias("last"), (at["n"] + F.least(F.lit(WINDOW_WORDS), i - at["last"])).alias("n")),
        lambda at: at["n"].cast("long"))
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_sorted")


def group_limits(stats: DataFrame, spread: float = 3.0, weight: int = 200, headroom: float = 0.25) -> DataFrame:
    """The limit of every measure for each (language, source).

    limit = q75 + spread * max(q75 - q25, least).  The quantiles come from KLL
    sketches that merge map-side, so a source that holds a third of all rows
    costs its task one small sketch per input split.  The limits of a source
    with n documents and of its language are mixed as n to `weight`, by their
    ratio, so that a wide limit of the language doesn't outweigh a narrow one.
    The result exceeds the language's by its `headroom`-th part at most.
    The limits are stored: joins then know how small they are and leave the
    documents where they lie.
    """
    found = measures()
    by_source = stats.filter(~F.col("base_failed")).groupBy("_lang", "_source").agg(
        F.count("*").alias("_n"), *(F.kll_sketch_agg_double(m.value.cast("double")).alias(m.name) for m in found))
    by_lang = by_source.groupBy("_lang").agg(*(F.kll_merge_agg_double(m.name).alias(f"_all_{m.name}") for m in found))

    def of_sketch(m: Measure, sketch: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + spread * F.greatest(high - low, F.lit(m.least))

    def limit(m: Measure) -> Column:
        source, lang = of_sketch(m, m.name), of_sketch(m, f"_all_{m.name}")
        mixed = lang * F.pow(source / lang, F.col("_n") / (F.col("_n") + weight))
        return F.least(mixed, (1 + headroom) * lang).alias(f"_max_{m.name}")

    return stored(by_source.join(by_lang, "_lang").select("_lang", "_source", *(limit(m) for m in found)), "quality_rules")


COUNTS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_marks", "n_dup_lines", "n_repeat_words"]


def _counted(docs: DataFrame, carry: list[str]) -> DataFrame:
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return text_stats(docs).select(
        *carry, *COUNTS, failed.alias("base_failed"),
        F.coalesce(F.col("lang"), F.lit("")).alias("_lang"),
        F.coalesce(F.col("source"), F.lit("")).alias("_source"))


def _judged(stats: DataFrame, limits: DataFrame, carry: list[str]) -> DataFrame:
    within = F.lit(True)
    for m in measures():
        within = within & (m.value <= F.coalesce(F.col(f"_max_{m.name}"), F.lit(float("inf"))))
    judged = stats.join(limits, ["_lang", "_source"], "left")
    return judged.select(*carry, *COUNTS, "base_failed", (~F.col("base_failed") & within).alias("kept"))


def judge(docs: DataFrame, carry: list[str], spread: float = 3.0, weight: int = 200,
          headroom: float = 0.25) -> DataFrame:
    """The columns `carry` of every row of `docs` with its counts, `base_failed` and `kept`.

    Reads `text`, `lang` and `source`; a carried column must not have the name
    of a count.  Null languages and sources are groups of their own.  A
    document fails the base rules with fewer than 20 words or more than 30 %
    of its words in repeated windows.  The texts are read once: the counts
    are stored, then serve both the sketches and the verdict.
    """
    stats = stored(_counted(docs, carry), "quality_rules")
    return _judged(stats, group_limits(stats, spread, weight, headroom), carry)


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that pass, with their own columns whatever their names.

    The texts are counted twice, for the limits and for the verdict, which
    saves a second copy of all documents on disk.
    """
    limits = group_limits(stored(_counted(docs.select("text", "lang", "source"), []), "quality_rules"))
    own = {c: f"_own_{i}" for i, c in enumerate(docs.columns)}
    held = docs.select("text", "lang", "source", *(F.col(f"`{c}`").alias(n) for c, n in own.items()))
    # The generator keeps the filter from counting each text once more.
    judged = _judged(_counted(held, list(own.values())), limits, list(own.values())).select(
        F.explode(F.array(F.struct("kept", *own.values()))).alias("_x")).select("_x.*")
    return judged.filter("kept").select(*(F.col(n).alias(c) for c, n in own.items()))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge(docs, ["doc_id"]).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                          "n_repeat_words", "base_failed", "kept")
