"""Decontamination, personal data, language, quality, mixing, pages and URLs on small rows."""

import hashlib
import re
import time

import pytest
from pyspark.sql import functions as F

from txnrisk.llm import (
    html_content,
    language,
    mixing,
    personal_data,
    quality,
    url_filter,
)

WORDS = "the cat sat on a mat and then it ran off to see what else was there to eat".split()


# Made-up personal data for the test.
PERSONAL = {
    "a@b.c_x@d.e and q@w": ["email:0:5", "email:5:11"],
    "1.2.3.4.5.6.7.8, 256.1.1.1": ["ip:0:7", "ip:8:15"],
    "é 4111 1111 1111 1111 / 4111-1111-1111-1112": ["card:2:21"],
    "+1 (234) 567-8901 or +12345": ["phone:0:17"],
    "😀 x@y.org": ["email:2:9"],
    "1 " * 20_000: [],
    "a" * 50_000 + "@": [],
    "": [],
    None: [],
}


def test_wellformed_personal_data_has_exact_places(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.personal_data_report(docs).collect()}
    for i, spans in enumerate(PERSONAL.values()):
        assert [s for s in found[i].spans.split(",") if s] == spans


def test_votes_add_announced_data_only(spark):
    text = "SSN: 123-45-6789. My name is John Smith. New York is large. ISBN 555-123-4567"
    docs = spark.createDataFrame([(i, text) for i in range(5)], "doc_id long, text string")
    report = personal_data.personal_data_report(docs)
    assert {r.spans for r in report.collect()} == {"identity:5:16,name:29:39"}
    assert personal_data.personal_data_report(docs.where("false")).count() == 0


# Made-up personal data for the test.
@pytest.mark.parametrize(
    "text,spans",
    [
        ("Mail: jane.doe (at) example (dot) org", "email:6:37"),
        ("Please call 555-123-4567 today", "phone:12:24"),
        ("ISBN 555-123-4567", ""),
        ("Contact John Smith", "name:8:18"),
        ("We met Mr John Smith. New York is large.", "name:10:20"),
    ],
)
def test_loose_forms_are_found_in_any_text(spark, text, spans):
    docs = spark.createDataFrame([(i, text) for i in range(5)], "doc_id long, text string")
    assert {r.spans for r in personal_data.personal_data_report(docs).collect()} == {spans}


def test_rare_finds_are_not_outvoted_by_common_phrases(spark):
    # Made-up personal data for the test.
    places = ["New York", "Great Britain", "Central Park", "North Sea"]
    texts = [f"The {places[i % 4]} and {places[i % 3]} are large. Number {i}." for i in range(1000)]
    texts += ["My name is John Smith."] * 10 + ["Mi nombre es José García."] * 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.personal_data_report(docs).where("spans != ''").collect()}
    assert found == {i: "name:11:21" if i < 1010 else "name:13:24" for i in range(1000, 1020)}


def _plain_base_spans(text):
    """Well-formed finds by the plain patterns."""
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for order, (kind, pattern) in enumerate(kinds.items()):
        for match in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", match[0])]
            doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                spans.append((match.start(), order, f"{kind}:{match.start()}:{match.end()}"))
    return ",".join(s for *_, s in sorted(spans))


def test_base_digest_equals_plain_patterns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    # Made-up personal data for the test; over a hundred finds in one text.
    many = " ".join(f"u{i}@mail{i}.org +1 202 555 01{i % 90 + 10} 10.0.{i}.1 4111 1111 1111 1111," for i in range(150))
    docs = docs.unionByName(spark.createDataFrame([(-1, many), (-2, None)], docs.schema))
    digests = {r.doc_id: r.base_sha256 for r in personal_data.personal_data_report(docs).collect()}
    for row in docs.collect():
        want = hashlib.sha256(_plain_base_spans(row.text or "").encode()).hexdigest()
        assert digests[row.doc_id] == want


ENGLISH = "This is a plain text about the weather and what people think of it in the north."
GERMAN = "Dies ist ein einfacher Text über das Wetter und was die Menschen im Norden denken."


def test_languages_from_text_and_labels(spark):
    rows = [(i, ENGLISH + f" {i}", "en", "a") for i in range(20)]
    rows += [(i, GERMAN + f" {i}", "de", "b") for i in range(20, 40)]
    rows += [(40, GERMAN, "en", "a"), (41, ENGLISH, None, None), (42, None, "en", "a")]
    rows += [(43, "12 345 ...", "en", "a"), (44, "これは日本語の文章です。天気について書いています。", "ja", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in language.in_known_languages(docs).collect()}
    assert kept == set(range(42))
    assert language.in_known_languages(docs.where("false")).count() == 0


def test_quality_on_held_out_labels(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    train, held = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    judged = quality.classify_quality(docs, train, F.col("source"), F.col("lang"))
    right = held.join(judged, "doc_id").agg(F.avg((F.col("keep") == (F.col("quality") == 1)).cast("int")))
    assert judged.count() == docs.count() and right.first()[0] > 0.95
    unlabelled = quality.classify_quality(docs.limit(5), labels.where("false"), F.lit(None), F.lit(""))
    assert unlabelled.where("keep AND probability = 0.5").count() == 5
    none = quality.classify_quality(docs.where("false"), labels, F.col("source"), F.col("lang"))
    assert none.count() == 0


def test_raking_meets_its_targets(spark):
    cells = spark.createDataFrame(
        [(a, b, 10 * (a + 1) * (b + 2) ** a, 0.5, [0.2, 0.3, 0.5][b]) for a in range(2) for b in range(3)],
        "a int, b int, tokens long, a_target double, b_target double",
    )
    raked = mixing.rake(cells, ["a", "b"], rounds=20)
    for dimension in "ab":
        sums = raked.groupBy(f"{dimension}_target").agg(F.sum("weight").alias("w")).collect()
        # Two values of `a` share one target, so their weights sum to twice it.
        times = 2 if dimension == "a" else 1
        assert all(r.w == pytest.approx(times * r[0], abs=1e-6) for r in sums)


def test_mixture_reaches_its_targets(spark):
    sizes = {"big": 50_000, "mid": 9_000, "small": 900, "tiny": 40}
    rows = [
        (source, language, topic, int(size * share * (1 + 3 * (topic == "a" and language == "en"))))
        for source, size in sizes.items()
        for language, share in {"en": 0.6, "es": 0.3, "fi": 0.01}.items()
        for topic in "ab"
    ]
    cells = spark.createDataFrame(rows, "source string, language string, topic string, tokens long")
    rates = mixing.cell_rates(cells)
    assert rates.where("rate < 0 OR rate > 1").count() == 0 and rates.count() == len(rows)
    shares = mixing.reached_shares(rates).collect()
    assert len(shares) == 9
    assert all(abs(r.target_share - r.reached_share) < 0.01 for r in shares)
    drawn = rates.agg(F.sum(F.col("tokens") * F.col("rate"))).first()[0]
    assert drawn == pytest.approx(mixing.KEPT_SHARE * sum(r[-1] for r in rows), rel=0.01)
    # Sources too small for their flattened share are kept whole.
    tiny = rates.where("source = 'tiny'").agg(F.min("source_target"), F.sum("tokens")).first()
    assert tiny[0] == tiny[1]


def test_own_targets_replace_the_flattened_shares(spark):
    cells = spark.createDataFrame(
        [(s, "en", t, 1000) for s in "abc" for t in "xy"], "source string, language string, topic string, tokens long"
    )
    own = spark.createDataFrame(
        [("source", "a", 0.0), ("source", "b", 1.0), ("source", "c", 3.0)], "dimension string, value string, share double"
    )
    reached = mixing.reached_shares(mixing.cell_rates(cells, kept_share=0.4, targets=own)).where("dimension = 'source'")
    assert {r.value: round(r.reached_share, 3) for r in reached.collect()} == {"a": 0.0, "b": 0.25, "c": 0.75}


def test_mixture_draws_hot_sources_less(spark):
    rows = [(i, "some words of text " * 20, "en", "hot" if i % 4 else f"s{i % 5}") for i in range(2000)]
    rows += [(2000, None, None, None), (2001, "", "en", "hot")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mixture_report(docs)
    share = {r.hot: r.s for r in mixed.groupBy((F.col("source") == "hot").alias("hot")).agg(F.avg(F.col("selected").cast("int")).alias("s")).collect()}
    assert share[True] < share[False] and mixed.count() == len(rows)
    assert mixed.where("doc_id >= 2000 AND selected").count() == 0
    assert mixing.sampled_mixture(docs.where("false")).count() == 0


PAGE = """<html><head><title>T</title></head><body class="no-sidebar"><header><h1>Site</h1></header>
<div id=menu><a href=x>One</a></div><main><article><header><h1>Head  &amp; line</h1></header>
<p>First <i>para</i>graph, with text.<p>Second &eacute; one.<ul><li>a<li>b</ul><aside>side</aside>
<div class="ad">Buy</div><form><p>Mail</p></form><script>var x = "</p>";</script>
<section class="comments"><article><p>I like it, really, very much so, indeed.</p></article></section>
</article></main><div class=notice>Cookies, cookies, and more.</div><footer>foot</footer>"""


def test_main_text_of_pages(spark):
    pages = {
        PAGE: "Head & line\nFirst paragraph, with text.\nSecond é one.\na\nb",
        "<div><a>Home</a></div><div class=post><h2>T</h2><p>Long text, with marks. More.</p></div>": (
            "T\nLong text, with marks. More."
        ),
        "plain": "plain",
        "": "",
        None: "",
        "<p>" * 2000 + "deep": "deep",
    }
    table = spark.createDataFrame(
        [(i, "u", h, "x") for i, h in enumerate(pages)], "page_id long, url string, html string, text string"
    )
    found = html_content.extract_main_text(table).orderBy("page_id").collect()
    assert [r.text for r in found] == list(pages.values())
    assert all(r.n_chars == len(r.text) for r in found)


STORY = "<p>The mill was built in 1820, and it burnt down twice.</p><p>It stands again, says the town.</p>"
STORY_TEXT = "The mill was built in 1820, and it burnt down twice.\nIt stands again, says the town."


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<body><form id='aspnetForm'><div class='nav'>Home</div>{STORY}</form></body>", STORY_TEXT),
        (f"<p>Read this.</p><article class='post tag-social'>{STORY}</article>", STORY_TEXT),
        (
            f"<article><p>An introduction, and more.</p><section class='social-history'>{STORY}</section></article>",
            f"An introduction, and more.\n{STORY_TEXT}",
        ),
        (f"<article>{STORY}<div class='social-links'><p>Share it, now.</p></div></article>", STORY_TEXT),
        (f"<article>{STORY}</article><form><p>Write to us, please.</p><input></form>", STORY_TEXT),
        (f"<article>{STORY}</article><article class='comment'><p>I was there, too.</p></article>", STORY_TEXT),
        (f"<article>{STORY}<div class='comment-list'>{STORY * 3}</div></article>", STORY_TEXT),
    ],
)
def test_names_and_forms_do_not_hide_the_article(page, text):
    assert html_content.main_text(page) == text


def test_deeply_nested_pages_take_seconds():
    depth = 100_000
    pages = ["<div>" * depth, "<div class='ad'>x" * depth, "<div>x" * depth + "</p>" * depth, "<ul><li>x" * depth]
    begun = time.monotonic()
    for page in pages:
        html_content.main_text(f"{page}<p>The end, at last.</p>")
    assert time.monotonic() - begun < 60


@pytest.mark.parametrize("frame", ["layout with-sidebar", "layout sidebar-right", "page comments-open"])
@pytest.mark.parametrize("tag", ["div", "article"])
def test_a_frame_named_after_what_it_holds_is_not_hidden(frame, tag):
    page = f"""<div class="{frame}"><{tag} class="post has-comments"><p>A story, told at some length.</p>
    <p>It goes on for a while, and then it ends.</p><div class="comments"><p>Nice.</p></div></{tag}>
    <div class="sidebar"><p>Other things.</p></div></div><div>Imprint</div>"""
    story = "A story, told at some length.\nIt goes on for a while, and then it ends."
    assert html_content.main_text(page) == story


def test_url_rules_and_model(spark):
    urls = {
        "https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/22#t": ("example.org", "/en/22", "org/", "allow"),
        "http://x.example.org/en/12": ("x.example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://shop.com/de/1": ("shop.com", "/de/1", "com/de/", "block"),
        "http://x.org": ("x.org", "", None, "allow"),
        "http://casino-bets.example.net/play": ("casino-bets.example.net", "/play", None, "block"),
        "http://library.example.net/read": ("library.example.net", "/read", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.filter_urls(pages, url_filter.seed_table(spark)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in judged] == list(urls.values())
