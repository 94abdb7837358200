"""Remove lines that repeat across many sites: menus, notices, licence lines.

A HyperLogLog sketch per line counts the sites it appears on; sketches of
partial groups merge in the aggregation.  A line clearly over the limit is
widespread, one clearly under it is kept, and lines near it get an exact
count.  Boilerplate stands beside many different texts, or returns on page after
page of each site, as menus do; a line that always comes with the same text is the
body of a copied document, which is left to near-duplicate removal.

Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.joins import join_per_key
from txnrisk.sources.storage import cut_lineage

MIN_SITES = 10
# A sketch of 2^12 buckets is off by under 5 % in nearly all cases.
SKETCH_LG_SIZE = 12
NEAR = 0.2
# Own lines per shared line from which a page counts as a text of its own with notices
# around it, and not as a copy with an edit.
MIN_OWN = 0.5
# Pages of a site that must share a whole menu, and own lines that each must have beside
# it.  Edited copies of a document share no such set, as each lacks the lines edited.
MENU_PAGES, MENU_OWN = 3, 2
BLANKS = " \t\r\f\v"


def _line_hash(line: Column) -> Column:
    """Hash of a line without outer blanks; null for a blank line, which is never removed."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _document_lines(docs: DataFrame, site_col: str, text_col: str) -> DataFrame:
    """Each different line of each document, with its site and the document's ``page``.

    Copies of a text on one site are one page.
    """
    site = F.coalesce(F.concat(F.lit("="), F.col(site_col)), F.lit(""))
    hashes = F.transform(F.split(F.col(text_col), "\n"), _line_hash)
    return docs.select(
        site.alias("site"),
        F.xxhash64(site, F.col(text_col)).alias("page"),
        F.explode(F.array_distinct(hashes)).alias("line"),
    ).where("line is not null")


def _sharing_pages(lines: DataFrame, spread: DataFrame) -> DataFrame:
    """Pages with lines of ``spread``: those ``lines``, and what else the page has.

    ``own`` is one of the page's other lines and ``n_own`` their number;
    ``rarest`` is the shared line that the fewest documents have.
    """
    rarity = F.shiftleft("n_docs", 32).bitwiseOR(F.col("line").bitwiseAND(F.lit(0xFFFFFFFF)))
    known = spread.select("line", "n_docs", rarity.alias("shared"))
    is_shared = F.col("shared").isNotNull()
    return (
        join_per_key(lines, known, ["line"], "n_docs", spread_by="page")
        .groupBy("site", "page")
        .agg(
            F.min(F.when(~is_shared, F.col("line"))).alias("own"),
            F.min("shared").alias("rarest"),
            (F.count_if(~is_shared) / F.count_if(is_shared)).alias("own_share"),
            F.array_sort(F.collect_set(F.when(is_shared, F.col("line")))).alias("lines"),
            F.size(F.collect_set(F.when(~is_shared, F.col("line")))).alias("n_own"),
        )
        .where(F.size("lines") > 0)
    )


def _in_many_contexts(pages: DataFrame, min_sites: int) -> DataFrame:
    """Lines that stand beside at least ``min_sites`` different contexts.

    The context is one of the page's own lines.  A page with few own lines may be
    an edited copy.  Its context is the rarest line that it shares, which the
    other copies have too.
    """
    context = F.when(F.col("own_share") >= MIN_OWN, F.col("own")).otherwise(F.col("rarest"))
    contexts = F.round(F.hll_sketch_estimate(F.hll_sketch_agg("context", SKETCH_LG_SIZE)))
    found = pages.select(F.explode("lines").alias("line"), context.alias("context")).groupBy("line")
    return found.agg(contexts.alias("contexts")).where(F.col("contexts") >= min_sites).select("line")


def _in_menus(pages: DataFrame, min_sites: int) -> DataFrame:
    """Lines in a set that whole pages of at least ``min_sites`` sites share beside different texts."""
    menus = (
        pages.where(F.col("n_own") >= MENU_OWN)
        .groupBy("site", "lines")
        .agg(F.countDistinct("own").alias("n_pages"))
        .where(F.col("n_pages") >= MENU_PAGES)
    )
    found = menus.select("site", F.explode("lines").alias("line")).groupBy("line")
    return found.agg(F.countDistinct("site").alias("n")).where(F.col("n") >= min_sites).select("line")


def widespread_lines(
    docs: DataFrame,
    site_col: str = "source",
    text_col: str = "text",
    min_sites: int = MIN_SITES,
) -> DataFrame:
    """``line`` (hash), ``n_sites`` and ``n_docs`` of the boilerplate of ``docs``.

    Such a line is found on at least ``min_sites`` sites, and either beside at
    least as many different contexts or in menus of as many sites, so more copies of
    a document never hide it.
    ``n_sites`` is exact near the limit and estimated above.  A null site counts
    as one site of its own.
    """
    lines = cut_lineage(_document_lines(docs, site_col, text_col), "document_lines")
    estimate = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_SIZE))
    spread = (
        lines.groupBy("line")
        .agg(estimate("site").alias("n_sites"), F.count("*").alias("n_docs"))
        .where(F.col("n_sites") >= min_sites * (1 - NEAR))
    )
    spread = cut_lineage(spread, "line_spread")
    sure = F.col("n_sites") >= min_sites * (1 + NEAR)
    exact = (
        lines.join(spread.where(~sure).select("line"), "line", "left_semi")
        .groupBy("line")
        .agg(F.countDistinct("site").alias("n_sites"), F.count("*").alias("n_docs"))
        .where(F.col("n_sites") >= min_sites)
    )
    spread = cut_lineage(spread.where(sure).unionByName(exact), "widespread_lines")
    pages = cut_lineage(_sharing_pages(lines, spread), "sharing_pages")
    boilerplate = _in_many_contexts(pages, min_sites).union(_in_menus(pages, min_sites))
    return spread.join(boilerplate.distinct(), "line")


def remove_widespread_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    site_col: str = "source",
    text_col: str = "text",
    min_sites: int = MIN_SITES,
) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``text`` and ``n_removed``.

    ``text`` is the document's text without its boilerplate lines (see
    :func:`widespread_lines`); the other lines stay as they are and in order.
    ``n_removed`` counts removed lines.  A document with no other line keeps
    them all: it may be the text that others quote, and near-duplicate removal leaves
    one of its copies.  A null text stays null.
    """
    spread = cut_lineage(
        widespread_lines(docs, site_col, text_col, min_sites), "boilerplate_lines"
    )
    key = F.coalesce(F.xxhash64(id_col), F.xxhash64(text_col))
    hashes = F.transform(F.split(F.col(text_col), "\n"), _line_hash)
    # Being widespread belongs to the line, so documents that share a key do no harm.
    own = docs.select(key.alias("key"), F.explode(F.array_distinct(hashes)).alias("line"))
    found = (
        join_per_key(own.where("line is not null"), spread, ["line"], "n_docs", spread_by="key")
        .where("n_sites is not null")
        .groupBy("key")
        .agg(F.collect_set("line").alias("found"))
    )
    lines = F.split(F.col("text"), "\n")
    kept = F.filter(
        lines, lambda x: ~F.coalesce(F.array_contains("found", _line_hash(x)), F.lit(False))
    )
    ours = F.col("found").isNotNull() & F.exists(kept, lambda x: _line_hash(x).isNotNull())
    return (
        docs.select(key.alias("key"), F.struct("*").alias("doc"), F.col(text_col).alias("text"))
        .join(found, "key", "left")
        .select(
            "doc",
            F.when(ours, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"),
            F.when(ours, F.size(lines) - F.size(kept)).otherwise(0).alias("n_removed"),
        )
    )


def line_dedup_report(docs: DataFrame) -> DataFrame:
    """Per document: its text without widespread lines and how many went."""
    cleaned = remove_widespread_lines(docs)
    return cleaned.select(F.col("doc.doc_id").alias("doc_id"), "text", "n_removed")


def without_widespread_lines(docs: DataFrame) -> DataFrame:
    """The documents with their text cleaned and ``n_chars`` set to its new length."""
    cleaned = remove_widespread_lines(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
