"""Quality rules that look at lines first, then at what is left of the document.

A line fails if nothing in it ends a sentence, if symbols litter it, if it lists links between
separators, or if it is a short notice such as a licence or a request for cookies. Failing
lines go; a document that loses too much of its text with them goes as a whole. All rules
are SQL expressions of one row: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.text import WORD, read_documents

#: A mark that ends a sentence, after which a line or a further sentence begins.
SENTENCE_END = r"""[.!?…。！？؟۔।]["'”’»)\]]*(?:\s|$)"""
#: What stands between the links of a menu, with white space around it.
SEPARATOR = r"[|•·»›→/>](?<!\S.)(?!\S)"
#: A menu has so many separators, and on average at most so many words between them.
MENU_SEPARATORS, MENU_WORDS = 3, 3
#: A line with so many runs of symbols, and more than so many for a hundred words, is no text.
SYMBOLS, SYMBOL_RUNS, SYMBOL_SHARE = r"[#*$%&<>^~{}\\]+", 3, 20
#: Phrases of notices. A line of more than NOTICE_CHARS characters with one of them is text about it.
NOTICE = (r"(?i)\b(?:all rights reserved|copyright (?:©|\(c\)|\d{4})|licen[sc]ed under|terms of (?:use|service)|privacy policy"
          r"|(?:uses?|accept) (?:all )?cookies|enable javascript|subscribe to (?:our|the) newsletter|lorem ipsum)\b")
NOTICE_CHARS = 200
#: Most characters of a hundred that a document may lose with its failing lines.
MOST_LOST = 50
#: Fewest words of a document, and most words of a hundred in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
_COUNTED = r"[#*$%&|<>]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def passes(line: Column) -> Column:
    """Whether a line is text. Lines without a word pass."""
    words, separators = F.regexp_count(line, F.lit(WORD)), F.regexp_count(line, F.lit(SEPARATOR))
    runs = F.regexp_count(line, F.lit(SYMBOLS))
    menu = _let(separators, lambda n: (n >= MENU_SEPARATORS) & (words - n <= MENU_WORDS * (n + 1)))
    littered = _let(runs, lambda n: (n >= SYMBOL_RUNS) & (100 * n > SYMBOL_SHARE * words))
    notice = (F.length(line) <= NOTICE_CHARS) & line.rlike(NOTICE)
    return ~line.rlike(r"[^\x20\x09-\x0D]") | (line.rlike(SENTENCE_END) & ~notice & ~menu & ~littered)


def _repeated_words(words: Column) -> Column:
    """How many words are in a three-word window that the text has twice or more."""
    # the windows that end at the first two words are shorter, so they equal no other
    hashes = F.transform(words, lambda word, i: F.xxhash64(F.get(words, i - 2), F.get(words, i - 1), word))

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(ordered, lambda w: F.filter(w, lambda x, k: (x["h"] == F.get(w, k - 1)["h"]) | (x["h"] == F.get(w, k + 1)["h"])))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"] - 2, x["i"] - 1, x["i"])))))

    return _let(hashes, lambda windows: F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows)))


def _measures(text: Column) -> Column:
    worded = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeats = _let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))
    return _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(_COUNTED)).cast("long").alias("n_symbols"),
        repeats.cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))


def clean_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (text and any other columns) with each text reduced to its lines that pass,
    and two columns more: lost_chars, the code points of the lines removed, and kept, which
    is false where these are more than MOST_LOST of a hundred. Columns of these names are
    replaced. A null text stays null and is kept, as an empty one is."""
    parts = F.split("text", "\n", -1)
    text = F.array_join(F.filter(parts, passes), "\n")
    cleaned = docs.select("*", text.alias("_clean"), F.length("text").alias("_chars"))
    lost = F.coalesce(F.col("_chars") - F.length("_clean"), F.lit(0)).cast("long")
    kept = lost * 100 <= MOST_LOST * F.coalesce("_chars", F.lit(0))
    others = [c for c in docs.columns if c not in ("lost_chars", "kept")]
    return cleaned.select(*[F.col("_clean").alias(c) if c == "text" else F.col(c) for c in others],
                          lost.alias("lost_chars"), kept.alias("kept"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (doc_id, text).

    Returns doc_id; n_words; word_chars, the code points in words; n_symbols; n_dup_lines,
    lines with a word that equal an earlier line; n_repeat_words, words in repeated
    three-word windows; base_failed, for texts that are short or repeat themselves; kept,
    whether the document passes that and :func:`clean_lines`; lost_chars. A null text
    counts as empty, and short. Other columns are not read.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    judged = clean_lines(texts.select("doc_id", "text", _measures(F.col("text")).alias("of")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (judged.select("doc_id", "of.*", "kept", "lost_chars").withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("kept")).alias("kept"), "lost_chars"))


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every row of the documents table."""
    return judge_documents(read_documents(spark, root))
