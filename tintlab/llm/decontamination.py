"""Finding benchmark items in documents, allowing for edits, by pigeonhole matching.

An item of ``n`` words may differ from its copy in ``n * max_error`` words
(inserted, deleted or replaced). Cut into one piece more than that budget, at
least one piece must occur unchanged, so only places around an exact piece hit are
looked at. There the edit distance is computed with Myers' bit-parallel method,
one machine-word operation per text word for the whole item at once.

Case and punctuation (ASCII and East Asian) are ignored. In scripts that put no
spaces between words every character counts as a word. The benchmark is cut into blocks
of bounded size, each with a search automaton of its own that a Python worker builds
once. All blocks are searched in one pass over the documents, which never move. A
worker holds the automata of the whole benchmark, so its memory grows with the items.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH_SCHEMA = "doc_id long, item_id long, distance int, first_word int, n_words int"
_PLAIN = bytes(32 if chr(c) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" or c < 32 else c for c in range(256))
_EAST_ASIAN_MARKS = re.compile("[\u3001-\u3003\u3008-\u3011\u3014-\u301f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
# Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
_finders: dict[str, list[ItemFinder]] = {}


def plain_words(text: str | None) -> list[str]:
    """Lower-cased words without punctuation; characters where a script does not separate words."""
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", _EAST_ASIAN_MARKS.sub(" ", text))
    return text.encode().translate(_PLAIN).decode().split()


def best_match(item: list[str], words: list[str]) -> tuple[int, int]:
    """Least edit distance of ``item`` to any run of ``words``, and the end of the first such run (Myers 1999)."""
    n = len(item)
    places: dict[str, int] = defaultdict(int)
    for i, w in enumerate(item):
        places[w] |= 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    up, down, distance, best, end = full, 0, n, n, 0
    for at, w in enumerate(words, 1):
        eq = places.get(w, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        right, left = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(right & top) - bool(left & top)
        right, left = (right << 1) & full, (left << 1) & full
        up, down = left | (full & ~((eq | down) | right)), right & (eq | down)
        if distance < best:
            best, end = distance, at
    return best, end


class ItemFinder:
    """One block of benchmark items, with an automaton that finds their pieces."""

    def __init__(self, items: list[tuple[int | None, str]], max_error: float):
        import ahocorasick

        self.ids, self.items, self.budget, pieces = [i for i, _ in items], {}, {}, defaultdict(list)
        for key, (_, text) in enumerate(items):  # by position, as different texts may share an id
            words = plain_words(text)
            if not words:
                continue
            budget = int(len(words) * max_error)
            self.items[key], self.budget[key] = words, budget
            cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces[" " + " ".join(words[a:b]) + " "].append((key, a, b - a))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, uses)
        self.pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int | None, int, int, int]]:
        """(item, distance, first word, words) of the best copy of each item in the text."""
        if not self.items:
            return []
        words, found, seen, counted, before = plain_words(text), {}, set(), 0, 0
        flat = " " + " ".join(words) + " "
        for end, uses in self.pieces.iter(flat):
            before, counted = before + flat.count(" ", counted, end), end  # words up to the piece's end
            for key, offset, length in uses:
                item, budget = self.items[key], self.budget[key]
                start = before - length - offset
                if (key, start) in seen or found.get(key, (1,))[0] == 0:
                    continue
                seen.add((key, start))
                lo = max(0, start - budget)
                around = words[lo : max(0, start + len(item) + budget)]
                distance, stop = best_match(item, around)
                if distance <= budget and distance < found.get(key, (budget + 1,))[0]:
                    _, back = best_match(item[::-1], around[:stop][::-1])
                    found[key] = (distance, lo + stop - back, back)
        return [(self.ids[key], *match) for key, match in found.items()]


def _finders_for(blocks: list, max_error: float):
    """Gives the finders of all blocks, which a Python worker builds once for all its tasks."""
    name = uuid.uuid4().hex

    def finders() -> list[ItemFinder]:
        if name not in _finders:
            if len(_finders) >= 2:  # searches, not blocks
                _finders.clear()
            _finders[name] = [ItemFinder(block.value, max_error) for block in blocks]
        return _finders[name]

    return finders


def _search(finders):
    def search(batches):
        for batch in batches:
            texts = zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
            rows = [(d, *m) for d, text in texts for finder in finders() for m in finder.find(text.as_py())]
            names = ["doc_id", "item_id", "distance", "first_word", "n_words"]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)

    return search


def _blocks(docs: DataFrame, benchmark: DataFrame, block_items: int) -> list:
    """The usable items in broadcast blocks of about ``block_items``."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text IS NOT NULL")
    blocks, made = items.count() // block_items + 1, []
    for i in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        made.append(docs.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"]) for r in rows]))
    return made


def _count_words(wanted):
    def count(batches):
        n, total = Counter(), 0
        for batch in batches:
            for text in batch["text"]:
                words = plain_words(text.as_py())
                total += len(words)
                n.update(w for w in words if w in wanted.value)
        yield pa.record_batch([pa.array([*n, None], pa.string()), pa.array([*n.values(), total], pa.int64())], names=["word", "n"])

    return count


def distinctive_items(docs: DataFrame, benchmark: DataFrame, max_error: float = 0.15, chance: float = 0.01) -> DataFrame:
    """``benchmark`` without the phrases that documents also hold by accident, such as an answer of one common word.

    Judged are the items too short for an edit. One stays if its words, drawn
    independently with their frequencies in ``docs``, would come together in this
    order fewer than ``chance`` times in all of ``docs``. Longer items always stay;
    null texts and texts without words go.
    """
    length = F.udf(lambda text: len(plain_words(text)), "int")
    items = benchmark.withColumn("_length", length("text")).filter("_length > 0")
    short = F.col("_length") * max_error < 1
    phrases = {r["text"]: plain_words(r["text"]) for r in items.filter(short).select("text").distinct().collect()}
    if not phrases:
        return items.drop("_length")
    wanted = docs.sparkSession.sparkContext.broadcast({w for words in phrases.values() for w in words})
    n = {r["word"]: r["n"] for r in docs.select("text").mapInArrow(_count_words(wanted), "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = max(1, n.get(None) or 0)
    common = [text for text, words in phrases.items() if total * math.prod(n.get(w, 0) / total for w in words) >= chance]
    spark = docs.sparkSession
    return items.drop("_length").join(F.broadcast(spark.createDataFrame([(t,) for t in common], "text string")), "text", "left_anti").select(benchmark.columns)


def contains_benchmark_item(docs: DataFrame, benchmark: DataFrame, max_error: float = 0.15, block_items: int = 2_000) -> Column:
    """True for the rows of ``docs`` whose whole text holds a benchmark item, by the rules of ``find_benchmark_items``."""
    finders = _finders_for(_blocks(docs, benchmark, block_items), max_error)

    @F.arrow_udf("boolean")
    def contains(text: pa.Array) -> pa.Array:
        return pa.array([any(finder.find(t.as_py()) for finder in finders()) for t in text], pa.bool_())

    return contains(F.col("text"))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, max_error: float = 0.15, block_items: int = 2_000) -> DataFrame:
    """One row per document and item found in it: doc_id, item_id, distance in words, and where its closest copy lies.

    Items too short for an edit (up to six words by default) must occur unchanged, as a
    phrase of whole words. Null texts contain nothing; items without an id are reported
    with a null item_id; repeated ids are taken row by row. Other columns of both tables
    are ignored; an empty table of either kind gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_search(_finders_for(_blocks(docs, benchmark, block_items), max_error)), MATCH_SCHEMA)
