"""Benchmark search against a plain edit-distance table."""

from __future__ import annotations

import random

from tintlab.llm.decontamination import ItemFinder, _finders_for, best_match, contains_benchmark_item, distinctive_items, find_benchmark_items, plain_words


def plain_distance(item, words):
    """Least edit distance of the item to any run of the words."""
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(words, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_distance_same_as_table():
    rng = random.Random(1)
    for _ in range(400):
        item, words = ([rng.choice("abc") for _ in range(rng.randint(lo, 70))] for lo in (1, 0))
        assert best_match(item, words)[0] == plain_distance(item, words)


def test_finds_all_items_within_the_budget(spark, docs_of):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [" ".join(rng.choices(vocabulary, k=rng.randint(8, 40))) for _ in range(25)]
    texts = [None, "", "  ", " ".join(rng.choices(vocabulary, k=20_000))]
    for _ in range(120):
        words = rng.choice(items).split()
        for _ in range(rng.randint(0, 8)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
            words = words or ["w1"]
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(0, 30)) + [w.upper() + "," for w in words] + rng.choices(vocabulary, k=9)))
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "too short")], "item_id long, text string")
    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            distance = plain_distance(item.split(), plain_words(text))
            if distance <= int(len(item.split()) * 0.15):
                expected.add((d, i))
    for block in (7, 1000):
        found = find_benchmark_items(docs_of(texts), benchmark, block_items=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected
    for r in found:
        copy = plain_words(texts[r.doc_id])[r.first_word : r.first_word + r.n_words]
        assert plain_distance(items[r.item_id].split(), copy) == r.distance


def test_empty_tables(spark, docs_of):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(docs_of(["a b c"]), none).count() == 0
    items = none.sparkSession.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert find_benchmark_items(docs_of(["a b c"]).filter("false"), items).count() == 0
    assert distinctive_items(docs_of(["a b c"]), none).count() == 0
    assert distinctive_items(docs_of(["a b c"]).filter("false"), items).count() == 1


def test_seven_words_allow_one_edit(spark, docs_of):
    item = spark.createDataFrame([(1, "one two three four five six seven", 0)], "item_id long, text string, distance int")
    docs = docs_of(["zero one two three 4 five six seven eight", "one two three 4 5 six seven"]).selectExpr("*", "9 AS item_id")
    assert [(r.doc_id, r.item_id, r.distance) for r in find_benchmark_items(docs, item).collect()] == [(0, 1, 1)]


def test_every_block_is_built_once(monkeypatch):
    class Block:
        value = [(1, "some words of an item")]

    built = []
    monkeypatch.setattr("tintlab.llm.decontamination.ItemFinder", lambda *a: built.append(1) or ItemFinder(*a))
    finders = _finders_for([Block()] * 9, 0.15)
    for _ in range(20):
        assert len(finders()) == 9
    assert len(built) == 9


def test_common_phrases_are_not_distinctive(spark, docs_of):
    texts = [f"yes it is word{i} and of the other{i}" for i in range(300)] + [None, "", "What is the capital of France? Paris"]
    items = ["yes", "it is", "What is the capital of France?", "yes it is word1 and of the other1 and more of it", None, "?!"]
    kept = distinctive_items(docs_of(texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert kept.columns == ["item_id", "text"]
    assert {r.item_id for r in kept.collect()} == {2, 3}


def test_texts_that_share_an_id_are_all_found(spark, docs_of):
    items = [" ".join(f"{name}{i}" for i in range(12)) for name in ("first", "second")]
    benchmark = spark.createDataFrame([(1, t) for t in items], "item_id long, text string")
    docs = docs_of([f"before {t} after" for t in items] + ["neither of them"])
    assert sorted((r.doc_id, r.item_id, r.distance) for r in find_benchmark_items(docs, benchmark).collect()) == [(0, 1, 0), (1, 1, 0)]
    assert [r.doc_id for r in docs.filter(contains_benchmark_item(docs, benchmark)).orderBy("doc_id").collect()] == [0, 1]


def test_short_unspaced_and_unnamed_items(spark, docs_of):
    items = [
        (1, "What is the capital of France?"),
        (2, "请问世界上最高的山峰叫什么名字"),
        (3, "เมืองหลวงของประเทศไทยคือเมืองอะไร"),
        (4, "水的沸点？"),
        (None, "an item without an id that is long enough to allow one edit"),
        (5, "?!"),
    ]
    texts = {  # made-up copies, some with an edit
        "He asked: what is the capital of FRANCE, again": {1},
        "what is the old capital of France": set(),
        "what is the capital of Frances": set(),
        "第一题：请问世界上最高的山叫什么名字？答案在下面。": {2},
        "คำถามเมืองหลวงของประเทศไทยคือเมืองอะไรครับ": {3},
        "问：水的沸点，是多少": {4},
        "问：水的冰点，是多少": set(),
        "here an item without any id that is long enough to allow one edit": {None},
        "?!": set(),
    }
    benchmark, docs = spark.createDataFrame(items, "item_id long, text string"), docs_of(list(texts))
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, benchmark).collect()}
    assert found == {(d, i) for d, ids in enumerate(texts.values()) for i in ids}
    assert {r.doc_id for r in docs.filter(contains_benchmark_item(docs, benchmark)).collect()} == {d for d, _ in found}
