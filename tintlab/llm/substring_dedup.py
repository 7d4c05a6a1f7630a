"""Removal of passages that already occur earlier in the corpus, by relative Lempel-Ziv parsing.

The corpus is cut into *reference blocks*: runs of neighbouring document ids with
a few megabytes of text each. The index of a block holds each of its seeds, the
hashes of ``window`` consecutive words, with the place where it first stands. A
document is factored from left to right against all blocks: a factor starts at
the first place in the corpus that holds the next ``window`` words, and grows for
as long as the document and that reference text go on alike, word by word. So
every factor stands in its reference block as a whole. At a factor's end the
words that straddle the boundary are looked up on their own, so a passage that
continues elsewhere is not missed; such factors overlap. Every factor has at
least ``window`` words and is a duplicate span. A factor also ends where the next
words have an earlier first place, for example after each period of a text that
repeats itself.

How the work is spread:

* documents meet their block through one shuffle of the text;
* the indexes are joined by seed, each block sending a seed once however many of
  its documents contain it, so a passage found in a third of all documents costs
  one entry per block and never gathers its documents in one task;
* a block gets back only the seeds that an earlier block also holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tintlab.llm.words import hash_words, join_kept_words, sequence_hashes, text_slices

KEPT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, kept_text string, "
    "factors array<struct<start: int, length: int, reference_block: int>>"
)


def id_blocks(docs: DataFrame, block_bytes: int) -> tuple[Column, int]:
    """A column numbering runs of neighbouring ids with about ``block_bytes`` of text each, and the number of runs.

    Runs follow the order of ``doc_id``; rows with one id share a run, and null ids come first.
    Only a single id with more text makes a run much larger.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(total // block_bytes) + 1
    # An id counts once for every 1/256 of a block that its text fills; the hash rounds short texts up or down evenly.
    unit = max(1, block_bytes // 256)
    marks = ((F.octet_length("text") + F.pmod(F.xxhash64("doc_id"), F.lit(unit))) / unit).cast("int")
    weighted = docs.select("doc_id", F.explode(F.array_repeat(F.lit(0), marks)))
    cuts = weighted.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], max(10_000, 20 * n))).first()[0] if n > 1 else None
    if not cuts:
        return F.lit(0), 1
    cuts = sorted(set(cuts))
    # Binary search for the number of cuts at or below the id, one step for each power of two.
    table = F.array(*[F.lit(c) for c in cuts]) if len(cuts) < 100 else F.from_json(F.lit(str(cuts)), "array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))])
    found = F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when((at + step <= len(cuts)) & (F.get(table, at + step - 1) <= F.col("doc_id")), at + step).otherwise(at),
    )
    return F.coalesce(found, F.lit(0)), len(cuts) + 1


def _in_order(block: pa.Table) -> pa.Table:
    order = pc.sort_indices(block, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start")
    return block.take(order).combine_chunks()


def _packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on: bytes that are mostly zero compress well together."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(column, dtype) -> list[np.ndarray]:
    size = np.dtype(dtype).itemsize
    return [np.ascontiguousarray(np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T).view(dtype).ravel() for x in column]


def _packed_seeds(seeds: np.ndarray) -> bytes:
    """Rising seeds as their differences."""
    return _packed(np.diff(seeds, prepend=np.uint64(0)))


def _unpacked_seeds(column) -> list[np.ndarray]:
    return [np.cumsum(x, dtype=np.uint64) for x in _unpacked(column, np.uint64)]


def _parsed(block: pa.Table, window: int):
    """Slices of the block's documents with their words, and the start, seed and place in the block of each window.

    Places count words, with one left out between documents, so that no two documents adjoin.
    """
    column = block["text"].combine_chunks() if block.num_rows else pa.array([], pa.string())
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    base = 0
    for lo, hi, data, offsets in text_slices(column):
        words = hash_words(data, offsets)
        seeds = sequence_hashes(words.hashes, window)
        starts = np.arange(len(seeds))
        doc = np.repeat(np.arange(hi - lo), np.diff(words.first))[: len(seeds)]
        whole = starts + window <= words.first[doc + 1]
        yield lo, hi, data, offsets, words, starts[whole], seeds[whole], (starts + doc + base)[whole].astype(np.int32)
        base += len(words.hashes) + hi - lo


def _block_index(window: int, buckets: int):
    cuts = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def index(block: pa.Table) -> pa.Table:
        slices = [(seeds, places) for *_, seeds, places in _parsed(_in_order(block), window)]
        seeds, first = np.unique(np.concatenate([s for s, _ in slices]), return_index=True)
        places = np.concatenate([p for _, p in slices])[first]
        at = np.searchsorted(seeds, cuts)
        rows = [(b, s, p) for b, (s, p) in enumerate(zip(np.split(seeds, at), np.split(places, at), strict=True)) if len(s)]
        return pa.table(
            {
                "bucket": pa.array([b for b, *_ in rows], pa.int32()),
                "block": pa.array([block["block"][0].as_py()] * len(rows), pa.int32()),
                "seeds": pa.array([_packed_seeds(s) for _, s, _ in rows], pa.binary()),
                "places": pa.array([_packed(p) for *_, p in rows], pa.binary()),
            }
        )

    return index


def _match_blocks(bucket: pa.Table) -> pa.Table:
    """For the seeds of one hash range: what each block shares with an earlier one, and the first block and place that hold it."""
    bucket = bucket.sort_by("block")
    arrays = _unpacked_seeds(bucket["seeds"])
    blocks = np.repeat(bucket["block"].to_numpy(), [len(a) for a in arrays])
    seeds, places = np.concatenate(arrays), np.concatenate(_unpacked(bucket["places"], np.int32))
    order = np.argsort(seeds, kind="stable")  # equal seeds stay in block order
    seeds, blocks = seeds[order], blocks[order]
    new = np.ones(len(seeds), bool)
    new[1:] = seeds[1:] != seeds[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(seeds)), 0))[~new]
    seeds, to, sources, places = seeds[~new], blocks[~new], blocks[first].astype(np.int32), places[order[first]]
    order = np.argsort(to, kind="stable")
    to, at = np.unique(to[order], return_index=True)

    def parts(values: np.ndarray, pack) -> pa.Array:
        return pa.array([pack(p) for p in np.split(values[order], at[1:])][: len(to)], pa.binary())

    return pa.table(
        {
            "block": pa.array(to, pa.int32()),
            "seeds": parts(seeds, _packed_seeds),
            "sources": parts(sources, _packed),
            "places": parts(places, _packed),
        }
    )


def _first_seen(seeds: np.ndarray, places: np.ndarray, shared: pa.Table, own: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of a block, the first block and place before it that hold its words; block -1 for none."""
    order = np.argsort(seeds, kind="stable")
    ranked = seeds[order]
    new = np.ones(len(seeds), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    source = np.where(new, -1, own)
    place = places[order[np.maximum.accumulate(np.where(new, np.arange(len(seeds)), 0))]]
    if shared.num_rows:
        known = np.concatenate(_unpacked_seeds(shared["seeds"]))
        rising = np.argsort(known)
        known = known[rising]
        at = np.minimum(np.searchsorted(known, ranked), len(known) - 1)
        hit = known[at] == ranked
        source[hit] = np.concatenate(_unpacked(shared["sources"], np.int32))[rising][at[hit]]
        place[hit] = np.concatenate(_unpacked(shared["places"], np.int32))[rising][at[hit]]
    back = np.empty(len(seeds), np.int64)
    back[order] = np.arange(len(seeds))
    return source[back], place[back]


def _factor_block(window: int):
    def factor(block: pa.Table, shared: pa.Table) -> pa.Table:
        if not block.num_rows:
            return _cut_schema().empty_table()
        block = _in_order(block)
        slices = list(_parsed(block, window))
        seeds, places = (np.concatenate([s[k] for s in slices]) for k in (-2, -1))
        found, place = _first_seen(seeds, places, shared, block["block"][0].as_py())
        at, parts = 0, []
        for lo, hi, data, offsets, words, starts, *_ in slices:
            source, origin = np.full(len(words.hashes), -1), np.arange(len(words.hashes))
            source[starts], origin[starts] = found[at : at + len(starts)], place[at : at + len(starts)]
            at += len(starts)
            parts.append(_cut(block.slice(lo, hi - lo), data, offsets, words, source, origin, window))
        return pa.concat_tables(parts)

    return factor


def _cut_schema() -> pa.Schema:
    factor = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("reference_block", pa.int32())])
    return pa.schema(
        [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()), ("factors", pa.list_(factor))]
    )


def _cut(rows, data, offsets, words, source, origin, window) -> pa.Table:
    """Join matches that follow each other in their reference text into factors, and take their words out of the texts."""
    n = len(words.hashes)
    hit = source >= 0
    change = np.ones(n, bool)
    change[1:] = (source[1:] != source[:-1]) | (hit[1:] & (origin[1:] != origin[:-1] + 1))
    change[words.first[:-1][words.first[:-1] < n]] = True
    starts = np.flatnonzero(change)
    lengths = np.diff(np.append(starts, n)) + window - 1
    long = hit[starts]
    starts, lengths = starts[long], lengths[long]
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths, -1)
    keep = np.cumsum(edge)[:n] == 0
    before = np.concatenate([[0], np.cumsum(~keep)])
    doc = np.searchsorted(words.first, starts, "right") - 1
    factors = pa.StructArray.from_arrays(
        [
            pa.array((starts - words.first[doc]).astype(np.int32)),
            pa.array(lengths.astype(np.int32)),
            pa.array(source[starts].astype(np.int32)),
        ],
        fields=list(_cut_schema().field("factors").type.value_type),
    )
    return pa.Table.from_arrays(
        [
            rows["doc_id"].combine_chunks() if isinstance(rows["doc_id"], pa.ChunkedArray) else rows["doc_id"],
            pa.array(np.diff(words.first)),
            pa.array(np.diff(before[words.first])),
            join_kept_words(data, offsets, words, keep),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, words.first).astype(np.int32)), factors),
        ],
        schema=_cut_schema(),
    )


def remove_repeated_passages(docs: DataFrame, window: int = 20, block_bytes: int = 8 << 20) -> DataFrame:
    """Take out every word covered by ``window`` consecutive words that also start earlier in the corpus.

    Earlier means in a smaller ``doc_id``, or further up in the same document.
    Matches are judged on the texts as given, not on what is left of them.

    Returns one row per input row: doc_id, n_words, n_removed, kept_text (the
    remaining words joined by single spaces) and the duplicate factors (first
    word, length in words, number of the reference block). A null or empty text
    has no words; rows that repeat an id count as further documents, ordered by
    text; a null id comes before all others. Other columns are ignored.
    """
    block, n = id_blocks(docs, block_bytes)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", block.cast("int").alias("block"))
    index = texts.groupBy("block").applyInArrow(_block_index(window, n), "bucket int, block int, seeds binary, places binary")
    shared = index.groupBy("bucket").applyInArrow(_match_blocks, "block int, seeds binary, sources binary, places binary")
    return texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_factor_block(window), KEPT_SCHEMA)
