"""Line-first cleaning: judge each line, then the document by what is left.

Lines without closing punctuation, lines that are menus, lines of decoration or
shouting, and boilerplate go.  A document that loses more than half of its
characters this way is rejected, as is one that is very short or repeats itself.
Everything is a column expression; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r" \t\n\x0B\f\r"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 30  # percent of the words
MAX_LOST = 0.5  # of the characters in lines

#: What a line of running text may end with: closing punctuation, then perhaps quotes or brackets.
CLOSED = r"""[.!?:;…。！？][\"'”’»)\]]*[ \t\r]*$"""
#: Signs of a menu or table of links.
NAVIGATION = (r"(\|[^|]*){2}|([>»›/][^>»›/]{1,25}){4}"
              r"|^\s*(home|menu|next|previous|back|login|log in|sign up|search|share|skip to content)\b.{0,20}$")
#: Standing phrases of page furniture.
BOILERPLATE = (r"all rights reserved|licensed under|released under the|terms of (use|service)|privacy policy"
               r"|(accept|uses?) cookies|enable javascript|powered by|lorem ipsum")
#: Words that carry decoration, and three shouted words in a row.
DECORATION = r"([#*$%&<>=_~^]{2,}[^#*$%&<>=_~^]*){3}"
SHOUTING = r"(\b\p{Lu}{2,}\b[^\p{L}]+){3}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.filter(F.split(text, f"[{BLANKS}]+"), lambda w: w != "")


def repeated_words(parts: Column) -> Column:
    """Words covered by runs of ``WINDOW`` words that occur twice or more."""
    runs = F.transform(F.sequence(F.lit(1), F.size(parts) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(parts, i, WINDOW)))

    def covered(keys: Column) -> Column:
        order = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))

        def twice(ranked: Column) -> Column:
            def same(row, other):
                return F.coalesce(F.get(ranked, other)["key"] == row["key"], F.lit(False))

            marked = F.transform(ranked, lambda row, i: F.when(same(row, i + 1) | (i > 0) & same(row, i - 1), row["at"]))
            starts = F.sort_array(F.filter(marked, lambda at: at.isNotNull()))
            return F.aggregate(
                starts, F.struct(F.lit(0).alias("sum"), F.lit(0).alias("end")),
                lambda done, at: F.struct((done["sum"] + at + WINDOW - F.greatest(at, done["end"])).alias("sum"),
                                          (at + WINDOW).alias("end")),
                lambda done: done["sum"])

        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(let(order, twice))

    return F.when(F.size(parts) < WINDOW, 0).otherwise(let(runs, covered))


def line_passes(line: Column) -> Column:
    """Whether a line is running text; a line without words is no loss and passes."""
    folded = F.lower(line)
    return ~line.rlike(f"[^{BLANKS}]") | (
        line.rlike(CLOSED) & ~folded.rlike(NAVIGATION) & ~folded.rlike(BOILERPLATE) & ~line.rlike(DECORATION)
        & ~line.rlike(SHOUTING))


def judge(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one struct column ``rules``: measures, verdict and cleaned text.

    A null text counts as empty and is rejected as too short.  Fields: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``line_chars``, ``clean_text`` and ``kept``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    counts = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    lines = let(filled, lambda rows: F.struct(
        (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
        F.length(F.array_join(rows, "")).alias("line_chars"),
        F.array_join(F.filter(rows, line_passes), "\n").alias("clean_text")))
    found = docs.withColumn("_counts", counts).withColumn("_lines", lines)
    few = (F.col("_counts.n_words") < MIN_WORDS) | (
        100 * F.col("_counts.n_repeat_words") > MAX_REPEATED * F.col("_counts.n_words"))
    left = F.length(F.regexp_replace("_lines.clean_text", "\n", ""))
    return found.withColumn("rules", F.struct(
        "_counts.n_words", "_counts.word_chars",
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        "_lines.n_dup_lines", "_counts.n_repeat_words", few.alias("base_failed"), "_lines.line_chars", "_lines.clean_text",
        (~few & (left >= (1 - MAX_LOST) * F.col("_lines.line_chars"))).alias("kept"))).drop("_counts", "_lines")


def clean(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The accepted documents with their failing lines removed, columns as in ``docs``."""
    own = "_" * (1 + max(map(len, docs.columns)))  # keeps a column ``rules`` that the documents have
    judged = judge(docs.withColumnRenamed("rules", own), text_col).where("rules.kept")
    return judged.withColumn(text_col, F.col("rules.clean_text")).drop("rules").withColumnRenamed(own, "rules").select(
        docs.columns)
