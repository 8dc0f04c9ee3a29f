"""Rule-based cleaning that looks at lines first and at documents last.

Every line is held against rules of punctuation, navigation and boilerplate.
Lines that fail are removed.  A document is rejected when it is too short or
too repetitive as a whole, or when it loses too much of its text.  All steps
are column expressions, so nothing is shuffled and no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
FEWEST_WORDS = 50
# In percent of all words.
MOST_REPEATED = 50
# A document goes when more than this share of its characters stands in removed lines.
MOST_LOST = 0.3

# A sentence ends in one of these, perhaps inside closing quotes or brackets.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*\s*$"""
# More ASCII punctuation than this share of a line's characters is no prose.
MOST_PUNCTUATION = 0.15
PUNCTUATION = r"[!-/:-@\[-`{-~]"
# Menus and tables: so many separators in one line.
MENU_MARK = r"(?:\s[|»›>•·]\s)"
MOST_MENU_MARKS = 2
# Phrases of page furniture, in any case.
FURNITURE = (
    r"(?i)lorem ipsum|enable javascript|javascript is (?:disabled|required)|cookie (?:policy|settings)|use of cookies|we use cookies"
    r"|privacy policy|terms of (?:use|service)|all rights reserved|click here|read more|sign up for our newsletter|share (?:this|on) "
)


def line_passes(line: Column) -> Column:
    """Whether a line is prose. Blank lines pass."""
    prose = (
        line.rlike(SENTENCE_END)
        & (F.regexp_count(line, F.lit(PUNCTUATION)) <= MOST_PUNCTUATION * F.length(line))
        & (F.regexp_count(line, F.lit(MENU_MARK)) <= MOST_MENU_MARKS)
        & ~line.rlike(FURNITURE)
    )
    return ~line.rlike(WORD) | prose


def clean_by_lines(documents: DataFrame, most_lost: float = MOST_LOST) -> DataFrame:
    """One row for each document with its measures, its cleaned text and the verdict.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words inside runs of three words that occur twice or
    more in the text), ``base_failed``, ``kept``, ``n_lines``,
    ``n_removed_lines`` and ``clean_text``.  A null text is an empty one and
    fails for its length.  Repeated rows are judged each by itself; other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), F.split(text, "\n").alias("lines"))

    # Each run of three words becomes one number: its position in the low bits, its fingerprint in the others.
    # Sorted, equal runs are neighbours, whatever the length of the text.
    runs = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    bits = F.length(F.bin(F.size("words").cast("long")))
    numbered = split.select(
        "*", bits.alias("bits"), F.slice(runs, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("runs"),
        F.filter("lines", lambda line: line.rlike(WORD)).alias("full"), F.filter("lines", line_passes).alias("good"),
    )
    high = lambda value: F.call_function("shiftright", value, F.col("bits"))
    marked = F.transform("runs", lambda h, i: F.call_function("shiftleft", high(h), F.col("bits")).bitwiseOR(i.cast("long")))
    ordered = numbered.withColumn("marked", F.sort_array(marked)).drop("runs")
    same = lambda k, i, step: F.coalesce(high(k) == high(F.get("marked", i + step)), F.lit(False))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    places = F.transform(F.filter("marked", lambda k, i: same(k, i, -1) | same(k, i, 1)), lambda k: k.bitwiseAND(low))
    found = ordered.withColumn("places", F.sort_array(places)).drop("marked")
    # A repeated run adds its words up to where the next one starts.
    repeated = F.aggregate(
        F.transform("places", lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("places", i + 1) - p, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda total, n: total + n,
    )
    measured = found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("good")).cast("long").alias("n_removed_lines"),
        F.array_join("good", "\n").alias("clean_text"),
        F.length("text").alias("size"),
    )
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.length("clean_text") >= (1 - most_lost) * F.col("size"))).alias("kept"),
        "n_lines", "n_removed_lines", "clean_text",
    )
