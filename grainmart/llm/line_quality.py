"""Line-first quality rules: clean a text line by line, then reject documents that lose too much of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmart.llm.columns import let, words

SENTENCE_END = r"""[.!?:;…。][\s)\]"'»”’]*$"""
NOISE = r"[#*$%&|<>]+|[!?]{2,}"
SEPARATORS = r"[|»›•·]"
NAVIGATION = r"(?i)^\W*(home|menu|log ?in|sign (in|up)|next( page)?|previous( page)?|read more|back to top|share( this)?|search)\W*$"
BOILERPLATE = (r"(?i)all rights reserved|accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)|enable javascript"
               r"|licen[sc]ed under|released under the|subscribe to our")
REPEAT_WINDOW = 8


def line_passes(line: Column) -> Column:
    """Whether a line is running text: it ends like a sentence and is neither noise, navigation nor boilerplate.

    Noise means more than one run of symbols for five words; navigation, three separators or a menu label.
    """
    return (line.rlike(SENTENCE_END) & ~line.rlike(NAVIGATION) & ~line.rlike(BOILERPLATE)
            & (F.regexp_count(line, F.lit(SEPARATORS)) < 3)
            & (5 * F.regexp_count(line, F.lit(NOISE)) <= F.regexp_count(line, F.lit(r"\S+"))))


def repeated_words(word_list: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words inside runs of ``window`` words that the text has more than once."""

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        repeated = let(placed, lambda all_: F.filter(
            all_, lambda x, i: F.coalesce((x["h"] == F.get(all_, i - 1)["h"]), F.lit(False))
            | F.coalesce(x["h"] == F.get(all_, i + 1)["h"], F.lit(False))))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.sort_array(F.transform(repeated, lambda x: x["at"])), start,
                           lambda done, at: F.struct((done["n"] + window - F.greatest(F.lit(0), done["end"] - at)).alias("n"),
                                                     (at + window).alias("end")), lambda done: done["n"])

    def count(all_words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(all_words) - window + 1),
                           lambda i: F.xxhash64(F.slice(all_words, i, window)))
        return F.when(F.size(all_words) <= window, 0).otherwise(
            let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))))

    return let(word_list, count).cast("long")


def quality(docs: DataFrame, text: str = "text", min_words: int = 20, max_repeated: float = 0.3, max_lost: float = 0.5) -> DataFrame:
    """Measure and judge every document; all rows and columns stay.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under ``min_words``, or too many words
    in repeated runs), ``clean_text`` (lines that pass, null for a null text),
    ``lost`` (share of the characters in other lines; 0 for a text without
    lines) and ``kept``. Null and empty texts have no words, and so fail. An
    input column with one of these names is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = let(words(whole), lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                    F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                                                    repeated_words(w).alias("n_repeat_words")))
    by_line = let(lines, lambda x: F.struct(
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.length(F.array_join(x, "")).alias("chars"), F.array_join(F.filter(x, line_passes), "\n").alias("clean")))
    passed = F.length(F.regexp_replace("_lines.clean", "\n", ""))
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (docs.withColumns({"_words": measured, "_lines": by_line})
            .withColumns({"n_words": F.col("_words.n_words"), "word_chars": F.col("_words.word_chars"),
                          "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"),
                          "n_dup_lines": F.col("_lines.n_dup_lines"), "n_repeat_words": F.col("_words.n_repeat_words"),
                          "clean_text": F.when(F.col(text).isNotNull(), F.col("_lines.clean")),
                          "lost": F.when(F.col("_lines.chars") > 0, 1 - passed / F.col("_lines.chars")).otherwise(0.0)})
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= max_lost))
            .drop("_words", "_lines"))
