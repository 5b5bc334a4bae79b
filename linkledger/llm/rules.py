"""Cleaning documents line by line with fixed rules, in DataFrame functions only.

Every line is tried by rules on its punctuation, on menus and on boilerplate.
Lines that fail go, and a document that loses too much of its text that way is
rejected as a whole.  Figures on the whole document reject very short and very
repetitive ones beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r" \t\n\x0B\f\r"
_WORD = f"[^{_SPACE}]+"
_SYMBOL = r"[#*$%&|<>]"
#: Phrases of page furniture, in the languages seen most.
BOILERPLATE = (
    "(?i)(accept (all )?cookies|uses? cookies|cookie policy|privacy policy|terms of (use|service)|all rights reserved|enable javascript|"
    "lorem ipsum|subscribe to our|sign up for our|log ?in to|click here|read more|skip to content|alle rechte vorbehalten|datenschutzerkl|"
    "tous droits réservés|politique de confidentialité|todos los derechos reservados|política de privacidad)"
)
#: Marks that end a sentence, in the scripts that have any.
_STOPS = ".!?…。．！？｡।॥؟۔։።፧၊။។៕᠃᠉‼‽⁇⁈⁉᙮꘎꛳꓿"
#: A line ends a sentence if one of these marks stands last, closing quotes and brackets aside.  Thai and Lao have none.
SENTENCE_END = rf"""[{_STOPS}:;]["'”’»)\]」』]*\s*$|[\u0E00-\u0EFF]\s*$"""


def line_fails(line: Column) -> Column:
    """Whether a line is no prose; blank lines pass, as they hold no text to lose."""
    words = F.regexp_count(line, F.lit(_WORD))
    open_end = ~line.rlike(SENTENCE_END) & ((words < 20) | ~line.rlike(rf"[{_STOPS}]\s"))  # a long line may be cut within its last sentence
    punctuation = open_end | (F.regexp_count(line, F.lit(f"[!?]{{2,}}(?=[{_SPACE}]|$)")) * 3 > words) | (F.regexp_count(line, F.lit(_SYMBOL)) * 2 > words)
    menu = F.regexp_count(line, F.lit(r"\s[|»›•·/>]\s")) * 4 > words
    boilerplate = (words < 40) & line.rlike(BOILERPLATE)
    return (words > 0) & (punctuation | menu | boilerplate)


def repeated_words(docs: DataFrame, words: str, window: int = 8) -> DataFrame:
    """``docs`` with ``n_repeat_words``: how many of ``words`` stand in runs of ``window`` words found twice or more in the row.

    Runs are compared by 64-bit hashes.  Only rows in which two hashes agree are sorted to find where.
    """
    last = F.size(words) - window
    run = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("__hash", i + k) for k in range(window)]))
    found = docs.withColumn("__hash", F.transform(words, lambda w: F.xxhash64(w))).withColumn("__run", F.when(last >= 0, run).otherwise(F.array().cast("array<bigint>")))
    twice = F.size(F.array_distinct("__run")) < F.size("__run")
    placed = F.sort_array(F.transform("__run", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = found.withColumn("__placed", F.when(twice, placed))
    same = F.transform("__placed", lambda x, k: F.when(x.h.eqNullSafe(F.get("__placed", k - 1).h) | x.h.eqNullSafe(F.get("__placed", k + 1).h), x.i))
    covered = F.aggregate(
        F.sort_array(F.filter(same, lambda i: i.isNotNull())),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + window).alias("end"), (a.n + i + window - F.greatest(i, a.end)).alias("n")),
        lambda a: a.n,
    )
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("__hash", "__run", "__placed")


def judge_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", least_kept: float = 0.5) -> DataFrame:
    """One row for each row of ``docs``: its figures, the text that stays and whether the document does.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    clean_text, kept_words.  A document fails the base rules with under 20 words, or if over 30% of its words
    repeat in runs of eight.  Another one is kept if the lines that pass hold at least ``least_kept`` of its
    words.  A null text has no words and fails.  Ids may be null or repeat, each row being judged by itself.
    Other columns are ignored.
    """
    lines = F.split("text", "\n")
    spoken = F.filter(lines, lambda x: x.rlike(_WORD))
    bare = F.regexp_replace("text", f"^[{_SPACE}]+|[{_SPACE}]+$", "")
    read = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    split = read.withColumn("words", F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{_SPACE}]+")))
    counted = repeated_words(split, "words").select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(_SYMBOL)).cast("bigint").alias("n_symbols"),
        (F.size(spoken) - F.size(F.array_distinct(spoken))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        F.array_join(F.filter(lines, lambda x: ~line_fails(x)), "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = counted.withColumn("kept_words", F.regexp_count("clean_text", F.lit(_WORD)).cast("bigint")).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("kept_words") >= F.lit(least_kept) * F.col("n_words")))
