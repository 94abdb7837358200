"""Quality rules on counts, and on how far a text's make-up lies from its language's.

Two fixed rules come first: too few words, and too much repetition.  A text that
passes is then described by two histograms, of its kinds of characters and of
its language's most common words.  Their Jensen-Shannon distance to the average
text of the language shows lists, tables, shouting, markup or word salad,
whatever the language.  Short texts scatter widely by chance, so a histogram is
only judged from a minimum length on.

References are grouped sums over all documents.  Python only counts within one
text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.joins import join_dimension
from txnrisk.sources.storage import cut_lineage

BLANKS = " \t\n\v\f\r"
WORD = re.compile(r"[^ \t-\r]+")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COMMON_WORDS = 50
# ASCII letters and everything beyond ASCII.
LETTERS = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

# Kinds of characters, in the order of the histogram.
KINDS = ["lower-case or caseless letter", "capital letter", "digit", "blank", "line break", "punctuation", "symbol"]
BLANK = KINDS.index("blank")

# Largest distance to the language's average text, and the characters or words
# (blanks aside) from which on it is judged.
MAX_CHARACTER_DISTANCE, MIN_CHARACTERS = 0.2, 200
MAX_WORD_DISTANCE, MIN_LETTER_WORDS = 0.5, 200


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of every code point."""

    def kind(code: int) -> int:
        char = chr(code)
        category = unicodedata.category(char)
        if char in "\n\r\v\f":
            return 4
        if category[0] in "ZC":
            return 3
        if category in ("Lu", "Lt"):
            return 1
        if char in SYMBOLS or category[0] == "S":
            return 6
        return {"N": 2, "P": 5}.get(category[0], 0)

    return np.fromiter(map(kind, range(0x110000)), np.uint8, 0x110000)


def _repeated_words(words: list[str]) -> int:
    """Words inside runs of three that the text has at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[str, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = np.unique(codes[:-1] * len(numbers) + codes[1:], return_inverse=True)[1]
    _, runs, times = np.unique(pairs[:-1] * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
    again = times[runs] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def _shares(counts: np.ndarray, enough: bool) -> np.ndarray | None:
    return counts / counts.sum() if enough else None


def _measures(text: str, common: dict[str, int]) -> tuple:
    """The columns of MEASURES for one text."""
    words = WORD.findall(text)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.bincount(_kinds()[codes], minlength=len(KINDS))
    seen = np.zeros(COMMON_WORDS + 1, np.int64)
    for word in re.findall(LETTERS, text.lower()):
        seen[common.get(word, COMMON_WORDS)] += 1
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, SYMBOLS)),
        _repeated_lines(text),
        _repeated_words(words),
        _shares(kinds, kinds.sum() - kinds[BLANK] >= MIN_CHARACTERS),
        _shares(seen, seen.sum() >= MIN_LETTER_WORDS),
    )


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "kind_shares array<double>, word_shares array<double>"
)


def language_code(lang: Column) -> Column:
    """Two- or three-letter code before any region; empty for anything else."""
    return F.lower(F.regexp_extract(F.coalesce(lang, F.lit("")), "^([A-Za-z]{2,3})(?:[-_].*)?$", 1))


def common_words(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """The ``COMMON_WORDS`` words that most texts of each language have, as ``language, word, place``."""
    found = F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(LETTERS), F.lit(0))
    texts = docs.select(
        language_code(F.col(lang_col)).alias("language"), F.explode(F.array_distinct(found)).alias("word")
    )
    by_spread = Window.partitionBy("language").orderBy(F.desc("texts"), "word")
    return (
        texts.groupBy("language", "word")
        .agg(F.count("*").alias("texts"))
        .withColumn("place", F.row_number().over(by_spread))
        .where(F.col("place") <= COMMON_WORDS)
        .select("language", "word", (F.col("place") - 1).alias("place"))
    )


def _total(values: Column) -> Column:
    return F.aggregate(values.cast("array<double>"), F.lit(0.0), lambda a, b: a + b)


def _usual(shares: str, bins: int) -> Column:
    """Median share of each bin, so that odd texts do not shape the reference."""
    return F.array(*[F.percentile_approx(F.col(shares)[k], 0.5, 1000) for k in range(bins)])


def _scaled(shares: str) -> Column:
    return F.transform(shares, lambda share: share / _total(F.col(shares)))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares: 0 for equal ones, 1 for nothing in common."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    total = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    return F.when(total > 0, F.sqrt(total / 2)).when(total <= 0, 0.0)


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Counts, distances and verdict of every row of ``docs``.

    Columns: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``,
    ``character_distance`` and ``word_distance`` (null if too short to judge).
    A null text has no words and fails.  Texts without a language code are
    compared with each other.  A language whose texts are all too short has no
    reference and judges none.  Other columns are ignored.
    """
    places: dict[str, dict[str, int]] = {}
    # At most COMMON_WORDS for each possible code of two or three letters.
    for row in common_words(docs, lang_col, text_col).toLocalIterator():
        places.setdefault(row.language, {})[row.word] = row.place

    def measure(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in MEASURES.split(", ")]
        for texts, languages in batches:
            found = [_measures(t or "", places.get(code, {})) for t, code in zip(texts, languages)]
            yield pd.DataFrame(found, columns=names)

    measuring = F.pandas_udf(measure, MEASURES)
    language = language_code(F.col(lang_col))
    measured = docs.select(
        F.col(id_col), language.alias("language"), measuring(F.col(text_col), language).alias("found")
    ).select(id_col, "language", "found.*")
    measured = cut_lineage(measured, "text_measures")
    references = (
        measured.groupBy("language")
        .agg(_usual("kind_shares", len(KINDS)).alias("kinds"), _usual("word_shares", COMMON_WORDS + 1).alias("words"))
        .select("language", _scaled("kinds").alias("usual_kinds"), _scaled("words").alias("usual_words"))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    odd = (F.coalesce("character_distance", F.lit(0.0)) > MAX_CHARACTER_DISTANCE) | (
        F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE
    )
    distances = {
        "character_distance": divergence(F.col("kind_shares"), F.col("usual_kinds")),
        "word_distance": divergence(F.col("word_shares"), F.col("usual_words")),
    }
    judged = join_dimension(measured, references, "language", id_col).withColumns(distances)
    return judged.select(
        id_col,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~odd).alias("kept"),
        *distances,
    )
