"""Importance sampling, quality rules and infilling examples against plain versions."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from txnrisk.llm import importance, infilling, quality_rules

# Odd texts made up for the tests.
TEXTS = [
    "The Cat sat on the mat, and the cat sat on the mat again.\nSecond line\nSecond line\n \nSecond line ",
    "a b a b a b a b",
    "Éa ÀB 😀x y😀 zß\r\nz\t\vq 12ab",
    "$1 \\2 <p> {3} (a)+ [b] ^.$",
    "has <P> a marker",
    "#*$ %&| <>",
    "word " * 70,
    "x" * 300 + " " + "Yé" * 200,
    "one",
    " \n\t ",
    "",
    None,
] + [f"text number {i} of some more, and so on {'na ' * (i % 7)}" for i in range(60)]


def _documents(spark, texts=TEXTS):
    rows = [(i * 3, t, "en", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, rank string")


def _draw(label, k):
    return int(hashlib.sha256(label.encode()).hexdigest()[8 * k : 8 * k + 8], 16)


def _infilled(doc_id, text):
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [_draw(f"1:{doc_id}", k) for k in range(4)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    parts = ["".join(tokens[i:j]) for i, j in ((0, a), (a, b), (b, None))]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(parts[0]), len(parts[1]), f"<S>{parts[2]}<P>{parts[0]}<M>{parts[1]}"
    return len(tokens), "psm", len(parts[0]), len(parts[1]), f"<P>{parts[0]}<S>{parts[2]}<M>{parts[1]}"


def test_infilling_equals_plain_token_cuts(spark):
    docs = _documents(spark)
    made = {r.doc_id: r for r in infilling.infilling_examples(docs).collect()}
    told = {r.doc_id: r for r in infilling.infilling_report(docs).collect()}
    for i, text in enumerate(TEXTS):
        n, form, prefix, middle, output = _infilled(3 * i, text or "")
        assert (made[3 * i].n, made[3 * i].form, made[3 * i].output) == (n, form, output)
        row = told[3 * i]
        assert (row.prefix_chars, row.middle_chars) == (prefix, middle)
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert {r.form for r in told.values()} == {"plain", "psm", "spm"}
    assert infilling.infilling_report(docs.where("false")).count() == 0


def test_infilling_of_a_very_long_text(spark):
    text = "ab, é" * 300_000
    docs = spark.createDataFrame([(i, text) for i in range(4)] + [(None, text)], "doc_id long, text string")
    rows = infilling.infilling_report(docs).collect()
    assert {r.restored_sha256 for r in rows} == {hashlib.sha256(text.encode()).hexdigest()}
    assert all(r.n == 1_200_000 for r in rows)


@pytest.mark.parametrize("size", [1, 3, 63, 64, 65, 67, 128, 129, 1000])
def test_checksums_of_spans(size):
    data = np.random.default_rng(size).integers(0, 256, 3000).astype(np.uint8)
    starts = np.array([0, 5, 5, 2000])
    sizes = np.array([size, 1, size, size])
    want = [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, sizes)]
    assert importance.checksums(data, starts, sizes).tolist() == want


def _features(text, longest_run):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


@pytest.mark.parametrize("longest_run", [1, 2])
def test_importance_equals_plain_scores(spark, longest_run):
    target = ["the cat sat", None, "some more text", "na na na"]
    docs = _documents(spark)
    bench = spark.createDataFrame([(t,) for t in target], "text string")
    drawn = importance.importance_sample(
        docs, bench, longest_run=longest_run, min_words=10, percent=30, rows_per_task=7
    )
    found = {3 * i: _features(t, longest_run) for i, t in enumerate(TEXTS)}
    s = Counter(b for _, f in found.values() for b in f)
    t = Counter(b for x in target for b in _features(x, longest_run)[1])
    S, T = s.total(), t.total()
    want = {}
    for i, (n_words, features) in found.items():
        weight = sum(
            math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in features
        )
        h = _draw(f"2024:{i}", 0)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = (len(features), weight, score, n_words)
    order = sorted((i for i in want if want[i][3] >= 10), key=lambda i: (-want[i][2], i))
    rank = {i: k for k, i in enumerate(order[: len(order) * 30 // 100], 1)}
    got = {r.doc_id: tuple(r)[1:] for r in drawn.collect()}
    assert got == {i: (*want[i][:3], rank.get(i)) for i in want} and len(rank) > 5
    assert importance.importance_sample(docs.where("false"), bench).count() == 0
    assert importance.importance_sample(docs, bench.where("false")).count() == len(TEXTS)


def _counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
    )


def test_quality_counts_equal_plain_ones(spark):
    docs = _documents(spark)
    rows = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    for i, text in enumerate(TEXTS):
        want = _counted(text or "")
        row = rows[3 * i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.base_failed and row.kept)
    assert quality_rules.judge_quality(docs.where("false")).count() == 0


def test_quality_distances_tell_odd_texts(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    judged = quality_rules.judge_quality(docs).where("NOT base_failed").join(labels, "doc_id")
    shares = judged.selectExpr("quality", "int(kept) AS kept").groupBy("quality").avg("kept")
    kept = {row.quality: row["avg(kept)"] for row in shares.collect()}
    assert kept[1] > 0.98 and kept[0] < 0.1


def test_divergence_of_known_shares(spark):
    rows = [([0.5, 0.5], [0.5, 0.5]), ([1.0, 0.0], [0.0, 1.0]), (None, [1.0])]
    frame = spark.createDataFrame(rows, "p array<double>, q array<double>")
    found = [r[0] for r in frame.select(quality_rules.divergence(frame.p, frame.q)).collect()]
    assert found == [0.0, 1.0, None]
