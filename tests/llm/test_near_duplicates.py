"""Near-duplicate groups, piecewise fingerprints and line removal on small rows."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from txnrisk.llm import lines, piecewise_hash, simhash
from txnrisk.operators.network import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, doc string"


def docs(spark, texts, sources=None):
    """Documents with two extra columns whose names the operators use themselves."""
    rows = [
        (i, t, "en", (sources or ["s"] * len(texts))[i], len(t or ""), "k", "d")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points, max_bits):
    """Smallest index reachable over pairs at most ``max_bits`` apart."""
    group = list(range(len(points)))
    for i, p in enumerate(points):
        for j in range(i):
            if (p ^ points[j]).bit_count() <= max_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


TEXTS = [None, "", " \n", "One", "one", "a b", "A  B", "a b c d É", "a b c d é", "x " * 3000]
TEXTS += [f"the same long text with word {i % 3} in it and more words after" for i in range(9)]


def test_fingerprints_follow_their_definition(monkeypatch):
    assert [simhash.text_fingerprint(t) for t in TEXTS] == [plain_fingerprint(t) for t in TEXTS]
    monkeypatch.setattr(simhash, "TEXT_BLOCK_BYTES", 7)
    assert [simhash.text_fingerprint(t) for t in TEXTS] == [plain_fingerprint(t) for t in TEXTS]


def test_groups_equal_pairwise_links(spark):
    found = simhash.near_duplicate_groups(docs(spark, TEXTS)).collect()
    want = plain_groups([plain_fingerprint(t) for t in TEXTS], 2)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(want))


def test_sharded_search_loses_no_link(spark):
    rng = np.random.default_rng(7)
    points = rng.integers(-(2**63), 2**63, 500).tolist()
    for p in points[:200]:
        for _ in range(2):  # chains of close neighbours
            p ^= 1 << int(rng.integers(63)) ^ 1 << int(rng.integers(63))
            points.append(p)
    points = sorted(set(points))
    frame = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    links = simhash.fingerprint_links(frame, 2, shard_rows=25)
    parts = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    want = plain_groups([p & (2**64 - 1) for p in points], 2)
    assert [parts.get(p, p) for p in points] == [points[g] for g in want]


def test_one_document_of_each_group_stays(spark):
    table = docs(spark, TEXTS)
    repeated = table.unionByName(table.where("doc_id IN (3, 11)"))
    kept = simhash.first_of_groups(repeated)
    want = plain_groups([plain_fingerprint(t) for t in TEXTS], 2)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))
    assert simhash.first_of_groups(table.where("false")).count() == 0


def test_likeness_survives_an_edit(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(map(str, rng.integers(0, 10**6, 150 + 40 * i))) for i in range(12)]
    texts += ["Same. " * 400, None, "", "a"]
    whole = piecewise_hash.edit_likeness(docs(spark, texts)).orderBy("doc_id").collect()
    runs = piecewise_hash.edit_likeness(docs(spark, texts), run_rows=3).orderBy("doc_id").collect()
    assert runs == whole and [r.doc_id for r in whole] == list(range(16))
    assert all(r.near_edited > 0.5 and r.near_next < 0.2 for r in whole[:12])
    assert whole[13].fingerprint == whole[14].fingerprint and whole[13].near_next == 1.0
    assert piecewise_hash.edit_likeness(docs(spark, texts).where("false")).count() == 0


@pytest.mark.parametrize("a,b,common", [("", "x", 0), ("abcd", "abxd", 3), ("abc", "cab", 2)])
def test_common_subsequence(a, b, common):
    assert piecewise_hash._common(list(a), list(b)) == common


def test_widespread_lines_go_and_copies_stay(spark):
    own = "a line that belongs to document number "
    texts = [f"{own}{i} alone\nShared notice\n\n{own}{i}, again" for i in range(12)]
    texts += ["Shared notice", None, "", "Rare\nrare"]
    table = docs(spark, texts, [f"s{i}" for i in range(12)] + ["s1", "s1", None, None])
    cleaned = {r.doc_id: r for r in lines.line_dedup_report(table).collect()}
    assert all(cleaned[i].text == texts[i].replace("Shared notice\n", "") for i in range(12))
    assert [cleaned[i].text for i in range(12, 16)] == texts[12:]
    assert sum(r.n_removed for r in cleaned.values()) == 12
    few = lines.widespread_lines(table.where("doc_id < 9"))
    assert few.count() == 0
    kept = lines.without_widespread_lines(table)
    assert kept.columns == table.columns and kept.where("n_chars != length(text)").count() == 0
    assert lines.without_widespread_lines(table.where("false")).count() == 0
    assert lines.widespread_lines(table.where("doc_id < 10")).select(F.max("n_sites")).first()[0] == 10


def test_a_notice_longer_than_the_text_around_it_goes_but_copied_bodies_stay(spark):
    notice = "this notice is longer than all that the page itself has to say " * 3
    body = "first line of a copied story\nits second line\nits third line"
    texts = [f"page {i}\n{notice}" for i in range(12)] + [body + f"\nedit {i % 3}" for i in range(12)]
    table = docs(spark, texts, [f"s{i % 12}" for i in range(24)])
    cleaned = {r.doc_id: r.text for r in lines.line_dedup_report(table).collect()}
    assert [cleaned[i] for i in range(12)] == [f"page {i}" for i in range(12)]
    assert [cleaned[i] for i in range(12, 24)] == texts[12:]


def test_copies_of_one_page_do_not_shield_a_notice(spark):
    texts = [f"what page {i} has to say\nShared notice" for i in range(12)]
    texts += ["a page that many have copied\nShared notice"] * 30
    table = docs(spark, texts, [f"s{i % 12}" for i in range(42)])
    cleaned = lines.line_dedup_report(table).collect()
    assert all(r.text == texts[r.doc_id].split("\n")[0] for r in cleaned)


def test_two_long_notices_go_but_a_story_with_a_line_of_each_site_stays(spark):
    notices = ["all rights to this page are reserved " * 3, "we would like to hear from you " * 4]
    texts = [f"{notices[0]}\npage {i}\n{notices[1]}" for i in range(12)]
    story = "\n".join(f"part {k} of a story that many sites have printed" for k in range(4))
    texts += [f"{story}\nprinted by site {i}" for i in range(12)]
    table = docs(spark, texts, [f"s{i % 12}" for i in range(24)])
    cleaned = {r.doc_id: r.text for r in lines.line_dedup_report(table).collect()}
    assert [cleaned[i] for i in range(12)] == [f"page {i}" for i in range(12)]
    assert [cleaned[i] for i in range(12, 24)] == texts[12:]


def test_menus_go_from_pages_with_few_lines_of_their_own(spark):
    """Menus of 8 to 30 lines around two own ones, against a plain count of sites and pages."""
    rng = np.random.default_rng(5)
    menus = {size: [f"entry {k} of {size}" for k in range(size)] for size in (8, 30)}
    story = [f"part {k} of a story that many sites have printed, at some length" for k in range(10)]
    texts, sites = [], []
    for i in range(144):
        site = i % 12
        texts.append("\r\n".join([*menus[8 if site % 2 else 30], f"page {i}", f"what page {i} says"]))
        sites.append(f"s{site}")
        edited = list(story)
        for k in rng.choice(10, 2, replace=False):
            edited[k] += f" edit {i}"
        texts.append("\n".join(edited))
        sites.append(f"s{site}")
    for i in range(120):  # the small menu on more sites
        texts.append("\n".join([*menus[8], f"more {i}", f"yet more {i}"]))
        sites.append(f"t{i % 12}")
    texts += ["\n".join([*menus[30], f"last {i}", f"very last {i}"]) for i in range(120)]
    sites += [f"u{i % 12}" for i in range(120)]
    places = {}
    for text, site in zip(texts, sites):
        for line in text.splitlines():
            places.setdefault(line, {}).setdefault(site, set()).add(text)
    want = {
        line
        for line, found in places.items()
        if "entry" in line and sum(len(pages) >= 3 for pages in found.values()) >= 10
    }
    assert len(want) == 38
    for row in lines.line_dedup_report(docs(spark, texts, sites)).collect():
        left = [line for line in texts[row.doc_id].splitlines() if line not in want]
        assert row.text.splitlines() == left
