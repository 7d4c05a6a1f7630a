"""Quality model, severity model and adaptive rules on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from tintlab.llm.quality_model import FactorisationMachine, quality_score, train_quality_model
from tintlab.llm.quality_rules import adaptive_limits, apply_quality_rules, base_counts, merge_sketches, quantile_sketches, sketch_quantiles
from tintlab.llm.sparse import labelled_sample, with_rows
from tintlab.llm.toxicity import expected_severity, train_severity_model

WORDS = [f"word{i}" for i in range(80)]


def test_linear_time_pairs_equal_all_pairs():
    rng = np.random.default_rng(3)
    w, v = rng.normal(size=30), rng.normal(size=(30, 4))
    row, column, value = np.repeat(np.arange(5), 6), rng.integers(1, 30, 30), rng.normal(size=30)
    x = with_rows(5, row, column, value)
    for i, score in enumerate(FactorisationMachine(4, w, v).scores(x)):
        c, a = x.column[x.first[i] : x.first[i + 1]], x.value[x.first[i] : x.first[i + 1]]
        z = w[c] @ a + sum(v[c[p]] @ v[c[q]] * a[p] * a[q] for p in range(len(c)) for q in range(p))
        assert abs(score - 1 / (1 + np.exp(-z))) < 1e-4


def test_quality_of_unseen_texts(spark, docs_of):
    rng = random.Random(1)
    good = [" ".join(rng.choices(WORDS, k=60)) for _ in range(160)]
    bad = [" ".join(w + "$$$" for w in rng.choices(WORDS, k=60)) for _ in range(160)]
    docs = docs_of([*good, *bad, None, "", " \n"])
    labels = spark.createDataFrame([(i, int(i < 160)) for i in range(320) if i % 2] + [(None, 1), (7, None)], "doc_id long, quality int")
    scored = {r.doc_id: r.s for r in docs.withColumn("s", quality_score(docs, train_quality_model(docs, labels))).collect()}
    assert len(scored) == 323
    assert all((scored[i] >= 0.5) == (i < 160) for i in range(0, 320, 2))
    assert all(0 <= s <= 1 for s in scored.values())
    unlabelled = train_quality_model(docs, labels.filter("false"))
    assert {r.s for r in docs.select(quality_score(docs, unlabelled).alias("s")).collect()} == {0.5}


def test_severity_rises_with_the_grade(spark, docs_of):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        grade = i % 4
        words = rng.choices(WORDS, k=40) + [f"insult{k}," for k in range(grade)]  # made-up markers
        rng.shuffle(words)
        rows.append((" ".join(words), grade))
    model = train_severity_model(spark.createDataFrame([*rows[:400], (None, 0), ("x", None)], "text string, grade int"))
    assert list(model.thresholds) == sorted(model.thresholds)
    docs = docs_of([t for t, _ in rows[400:]] + [None, ""])
    got = {r.doc_id: r.s for r in docs.withColumn("s", expected_severity(docs, model)).collect()}
    means = [np.mean([got[i] for i in range(200) if rows[400 + i][1] == g]) for g in range(4)]
    assert means == sorted(means)
    assert means[0] < 0.5 < 1.5 < means[3]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {k for i, r in enumerate(runs) if runs.count(r) > 1 for k in (i, i + 1, i + 2)}
    lines, seen, repeated = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(again)


def test_counts_and_verdicts(docs_of):
    rng = random.Random(3)
    odd = [None, "", "\n\n", "a a a a", "é　b # <x>\n é　b # <x>\na b\na b", "x " * 500]
    plain = [" ".join(rng.choices(WORDS, k=rng.randint(50, 90))) for _ in range(300)]
    noisy = [" ".join(w + "***" for w in rng.choices(WORDS, k=70)) for _ in range(9)]
    mixed = ["\n".join(rng.choice(["a b c", "d #", "", " ", "a b"]) for _ in range(30)) for _ in range(40)]
    texts = odd + plain + noisy + mixed
    for r in apply_quality_rules(docs_of(texts)).collect():
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        if 6 <= r.doc_id < 315:
            assert r.kept == (r.doc_id < 306)
    assert apply_quality_rules(docs_of(["a"]).filter("false")).count() == 0


def test_junk_does_not_raise_its_own_limit(spark):
    rng = random.Random(5)

    def rows(source, n, junk):
        for i in range(n):
            words = rng.choices(WORDS, k=rng.randint(55, 90))
            bad = i < n * junk
            yield " ".join(w + "#" * bad for w in words), "en", source, bad  # symbols added for the test

    def wrong(made):
        table = spark.createDataFrame([(i, *r[:3]) for i, r in enumerate(made)], "doc_id long, text string, lang string, source string")
        return sum(r.kept == made[r.doc_id][3] for r in apply_quality_rules(table).collect())

    for n in (100, 1000):
        assert wrong([*rows("mixed", n, 0.4)]) == 0
        assert wrong([*rows("mixed", n, 0.4), *rows("clean", 1200, 0)]) == 0
        assert wrong([*rows("mostly junk", n, 0.9), *rows("clean", 1200, 0)]) == 0


def test_sketched_quantiles_near_exact_ones(docs_of):
    rng = random.Random(8)
    texts = [" ".join("x" * rng.randint(1, 4 + i % 9) for _ in range(60)) + " #" * (i % 7) for i in range(500)]
    exact = sorted(n_chars / n for n, n_chars, *_, again in map(plain_counts, texts) if 100 * again <= 50 * n)
    sketches = merge_sketches(quantile_sketches(base_counts(docs_of(texts))), "lang")
    got = sketch_quantiles(sketches, ["lang"]).filter("measure = 'word_length'").first()
    assert got.n == len(exact) > 100
    for name, p in (("middle", 0.5), ("high", 0.95), ("top", 0.99)):
        want = exact[int(np.ceil(p * len(exact))) - 1]
        assert abs(got[name] - want) <= 0.0101 * want


def test_limits_follow_their_source_without_a_jump(spark):
    rows = []

    def add(source, n, repeats):
        for i in range(n):  # distinct words, but every tenth text repeats a run of three
            run = "again and again "
            rows.append((len(rows), " ".join(f"w{i}x{k}" for k in range(90)) + " " + run * (repeats * (i % 10 == 0)), None, source))

    add("songs", 400, 12)
    add("prose", 400, 0)
    for n in (199, 200):
        add(f"songs of {n}", n, 12)
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    limits = {r.source: r.repeated_words for r in adaptive_limits(quantile_sketches(base_counts(table))).collect()}
    assert limits["prose"] < limits["songs"]
    assert abs(limits["songs of 199"] - limits["songs of 200"]) < 0.01
    named = table.selectExpr("*", "1 AS kept", "2 AS n_words", "3 AS limit_word_length", "'x' AS _lang")
    assert apply_quality_rules(named).filter("kept").count() == len(rows)


def test_sample_is_full_when_most_labels_have_no_document(spark, docs_of):
    labels = spark.range(5000).selectExpr("id AS doc_id", "id % 2 AS quality")
    assert labelled_sample(docs_of(["text"] * 60), labels, "quality", 50).count() == 50
