"""Fill-in-the-middle examples for training a model to complete gaps.

A text is cut at two token places into prefix, middle and suffix, which are then
written in another order behind markers, so that a model learns to produce the
middle last.  The tokens are counted, two cuts are drawn from a hash of the
document's id, and one match of a pattern with counted, possessive groups takes
the three parts.  The same id and seed always give the same example.

Only built-in Spark expressions are used.  Possessive groups never back up, so
a match reads a text once, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token: a run of ASCII letters, or any other single character.
RUN_OF_LETTERS, OTHER = "[A-Za-z]++", "[^A-Za-z]"
TOKEN = f"(?:{RUN_OF_LETTERS}|{OTHER})"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = "<[PSM]>"
# Where each part stands behind the markers of a form.
FORMS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def _drawn_numbers(id_column: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from a document's id; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def infilling_examples(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
) -> DataFrame:
    """One training example per row of ``docs``.

    Columns: the id, ``text`` (a null one as empty), ``n`` (tokens), ``form``
    and ``output``.  Form ``plain`` leaves the text as it is: an empty one, one
    that holds a marker itself, and all but ``percent`` of the others.  ``psm``
    writes prefix, suffix, middle; ``spm``, taken by ``suffix_first_percent`` of
    the rest, writes suffix, prefix, middle.  Repeated rows give equal examples;
    other columns are ignored.
    """
    text, n = F.col("text"), F.col("n")
    one, two, three, four = (F.col(f"h{k}") for k in range(1, 5))
    counted = docs.select(
        F.col(id_col),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        *[h.alias(f"h{k}") for k, h in enumerate(_drawn_numbers(F.col(id_col), seed), 1)],
    ).withColumn("n", F.regexp_count(text, F.lit(TOKEN)).cast("long"))
    plain = (text == "") | text.rlike(MARKER) | (three % 100 >= percent)
    form = F.when(plain, "plain").when(four % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = one % (n + 1), two % (n + 1)
    start, end = F.least(*cuts), F.greatest(*cuts)
    pattern = F.format_string(rf"(?s)\A({TOKEN}{{%d}}+)({TOKEN}{{%d}}+)(.*+)\z", start, end - start)
    order = F.when(F.col("form") == "spm", FORMS["spm"]).otherwise(FORMS["psm"])
    moved = F.regexp_replace(text, pattern, order)
    return counted.withColumn("form", form).select(
        id_col, "text", "n", "form", F.when(F.col("form") == "plain", text).otherwise(moved).alias("output")
    )


def _parts(output: Column) -> Column:
    """What stands behind each of the three markers, in their order."""
    return F.slice(F.split(output, MARKER, -1), 2, 3)


def restored_text(output: Column, form: Column) -> Column:
    """The text from which an example was made."""
    parts = _parts(output)
    return (
        F.when(form == "psm", F.concat(parts[0], parts[2], parts[1]))
        .when(form == "spm", F.concat(parts[1], parts[2], parts[0]))
        .otherwise(output)
    )


def infilling_report(docs: DataFrame) -> DataFrame:
    """Form, part lengths and digests of every document's example."""
    form, output = F.col("form"), F.col("output")
    prefix = F.when(form == "psm", _parts(output)[0]).when(form == "spm", _parts(output)[1])
    middle = F.when(form != "plain", _parts(output)[2])
    return infilling_examples(docs).select(
        "doc_id",
        "n",
        "form",
        F.length(prefix).cast("long").alias("prefix_chars"),
        F.length(middle).cast("long").alias("middle_chars"),
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restored_text(output, form), 256).alias("restored_sha256"),
    )
