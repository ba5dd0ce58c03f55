"""Quality rules whose limits follow the corpus, per language and source.

Counts of each text (words, symbols, repeated lines, repeated three-word
windows, capitals) give a few ratios.  Mergeable KLL sketches hold the
distribution of every ratio per language and source; their quartiles set how
far above its own group a document may lie.  Small groups take the limits of
their language, from the merged sketches.  All of it is built-in SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored, unused

BREAK = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.

    A ratio is too high above ``upper quartile + reach * max(interquartile range, slack)``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    slack: tuple[tuple[str, float], ...] = (("symbols", 0.04), ("capitals", 0.06), ("dup_lines", 0.2), ("repeats", 0.15))
    min_group: int = 200


def count_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts in ``COUNTS`` to every row; a null text counts as empty.

    Three-word windows are compared by 64-bit hashes within one document: they
    are sorted, so that equal ones are neighbours, and a word counts once
    however many repeated windows cover it.
    """
    docs = docs.drop(*COUNTS)
    words, lines, grams, found = unused(docs, "words", "lines", "grams", "found")
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn(words, F.array_remove(F.split(body, BREAK), "")) \
        .withColumn(lines, F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""))
    windows = F.when(F.size(words) > 2, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))))
    out = out.withColumn(grams, F.sort_array(windows))
    twice = F.filter(grams, lambda x, i: F.coalesce(x.h == F.get(grams, i - 1).h, F.lit(False))
                     | F.coalesce(x.h == F.get(grams, i + 1).h, F.lit(False)))
    out = out.withColumn(found, F.sort_array(F.transform(twice, lambda x: x.i)))
    covered = F.aggregate(F.transform(found, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(found, i + 1) - p, F.lit(3)))),
                          F.lit(0), lambda a, b: a + b)
    return out.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_capitals": F.length(F.regexp_replace(body, r"[^\p{Lu}]+", "")).cast("long"),
    }).drop(words, lines, grams, found)


def ratios() -> dict[str, Column]:
    """The ratios that adaptive limits apply to."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {"symbols": share("n_symbols", "n_words"), "capitals": share("n_capitals", "word_chars"),
            "dup_lines": share("n_dup_lines", "n_lines"), "repeats": share("n_repeat_words", "n_words")}


def limits(counted: DataFrame, rules: Rules, lang: str = "lang", source: str = "source") -> DataFrame:
    """The highest allowed value of each ratio per language and source."""
    sketches = counted.where(~F.col("base_failed")).groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source")).agg(
        F.count("*").alias("_n"), *(F.kll_sketch_agg_double(c).alias(k) for k, c in ratios().items()))
    sketches = stored(sketches, "quality-sketches")
    whole = sketches.groupBy(F.col("_lang").alias("_lang_all")).agg(*(F.kll_merge_agg_double(k).alias(f"{k}_all") for k in ratios()))
    both = sketches.join(whole, F.col("_lang").eqNullSafe(F.col("_lang_all")))

    def fence(name: str, slack: float) -> Column:
        sketch = F.when(F.col("_n") >= rules.min_group, F.col(name)).otherwise(F.col(f"{name}_all"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + rules.reach * F.greatest(high - low, F.lit(slack))).alias(f"_max_{name}")

    return both.select("_lang", "_source", *(fence(*s) for s in rules.slack))


def judge(docs: DataFrame, rules: Rules = Rules(), text: str = "text", lang: str = "lang", source: str = "source",
          keep_text: bool = True) -> DataFrame:
    """Add counts, ``base_failed`` and the verdict ``kept`` to every row of ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated three-word windows.  ``kept`` is
    false for those and for documents with a ratio above the limit of their
    language and source.  Null languages and sources form groups of their own.
    Columns with the names of added ones are replaced.  Texts are read once;
    ``keep_text=False`` leaves them out of the stored counts and the result.
    """
    counted = count_features(docs.drop("base_failed", "kept"), text)
    counted = counted.withColumn("base_failed", (F.col("n_words") < rules.min_words)
                                 | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")))
    counted = stored(counted if keep_text else counted.drop(text), "quality-counts")
    tops = limits(counted, rules, lang, source)
    [top] = unused(counted, "top")
    tops = tops.select(F.struct("*").alias(top))
    joined = counted.join(tops, F.col(lang).eqNullSafe(F.col(f"{top}._lang")) & F.col(source).eqNullSafe(F.col(f"{top}._source")), "left")
    fits = F.lit(True)
    for name, ratio in ratios().items():
        fits = fits & F.coalesce(ratio <= F.col(f"{top}._max_{name}"), F.lit(True))
    return joined.withColumn("kept", ~F.col("base_failed") & fits).select(*counted.columns, "kept")
