"""Exact near-duplicate classes by a grouped prefix join on word shingles.

Two documents are linked when their sets of distinct shingles reach a Jaccard
similarity. With all shingles in one fixed order, frequent ones last, linked sets
must share several within their first few (the *prefix*), so only sets that meet
that often in their prefixes are compared:

1. Equal sets become one node. Nodes with the same prefix and size form a group,
   and groups stand for their members while the prefixes are matched.
2. Groups that share a prefix shingle are expanded to their nodes: a *list* per
   shingle (and one per group of several nodes).
3. The members of each list are compared with the list's smallest node only, on
   their whole sets. Components of the links found so far settle most lists: all
   their nodes are already in one class. This keeps a family of many near copies
   linear in its size.
4. In the lists that are left, every two nodes from different classes are
   compared, so no link is lost, but for nodes in too few such lists to be linked. Short lists give pairs of nodes. The nodes of long
   ones, such as a family of copies that differ a little too much, are cut into
   blocks of bounded size; a task counts what the nodes of two blocks have in common by
   a matrix product. First these are their lists, which leaves the nodes with a possible
   partner; then their whole sets, which gives the links.

Shingles are 64-bit hashes; whole sets travel with 40 bits of each, which changes the
count of common shingles of two documents with a chance of about one in a million.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tintlab.llm.words import Words, hash_words, mix, sequence_hashes, text_slices
from tintlab.operators.components import connected_components
from tintlab.operators.joins import join_small
from tintlab.session import stage

_HOT = np.uint64(1 << 63)
# Prefix shingles that two linked sets have in common at least (all of them in smaller sets).
COMMON = 8
# Longest list whose nodes are paired one by one, and how much a block of a longer one holds.
SHORT_LIST = 32
BLOCK_SHINGLES = 1 << 18
BLOCK_NODES = 512


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each document, one after another, and where each document's begin.

    A document with fewer words has its whole sequence as one shingle; one without words has none.
    """
    n, counts = len(words.first) - 1, np.diff(words.first)
    doc = np.repeat(np.arange(n), counts)
    hashes = sequence_hashes(words.hashes, size)
    at = np.flatnonzero(np.arange(size, len(hashes) + size) <= words.first[1:][doc[: len(hashes)]])
    keys, owner = [hashes[at] >> np.uint64(1)], [doc[at]]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        keys.append(sequence_hashes(words.hashes[words.first[i] : words.first[i + 1]], int(counts[i])) >> np.uint64(1))
        owner.append(np.array([i]))
    keys, owner = np.concatenate(keys), np.concatenate(owner)
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[new], np.searchsorted(owner[new], np.arange(n + 1))


def _frequent(size: int, least: int):
    """Shingles found in several documents of one run of rows, with their number."""

    def count(batches):
        for batch in batches:
            for lo, hi, _, _ in text_slices(batch["text"], 8 << 20):
                parts = text_slices(batch["text"].slice(lo, hi - lo))
                keys = [shingle_sets(hash_words(data, offsets, lower=True), size)[0] for _, _, data, offsets in parts]
                keys = np.concatenate(keys)
                keys.sort()
                # Places where a shingle begins that is still there ``least - 1`` places on.
                later, begins = keys[least - 1 :], np.ones(len(keys), bool)
                begins[1:] = keys[1:] != keys[:-1]
                often = np.flatnonzero(begins[: len(later)] & (later == keys[: len(later)]))
                n = np.searchsorted(keys, keys[often], "right") - often
                yield pa.record_batch({"shingle": pa.array(keys[often].astype(np.int64)), "n": pa.array(n)})

    return count


def frequent_shingles(docs: DataFrame, size: int, share: float = 0.0005, most: int = 200_000) -> np.ndarray:
    """The most frequent shingles, rarest first, at most ``most`` of them.

    They only decide the order in which prefixes are built. Any order gives the
    same links; putting frequent shingles last keeps the prefix lists short.
    """
    n = docs.count()
    counts = docs.select("text").mapInArrow(_frequent(size, 4), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.filter(F.col("n") >= max(20, n * share)).orderBy(F.desc("n"), "shingle").limit(most).collect()
    return np.array([r["shingle"] for r in reversed(top)], np.uint64)


def _prefixes(size: int, percent: int, frequent):
    def prefixes(batches):
        last = frequent.value
        order = np.argsort(last)
        known = last[order]
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch["text"]):
                keys, first = shingle_sets(hash_words(data, offsets, lower=True), size)
                counts = np.diff(first)
                doc = np.repeat(np.arange(hi - lo), counts)
                rank = keys.copy()
                if len(known):
                    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    rank = np.where(known[at] == keys, _HOT + order[at].astype(np.uint64), keys)
                by_rank = np.lexsort((rank, doc))
                length = np.minimum(counts, counts - -(-percent * counts // 100) + COMMON)
                chosen = keys[by_rank][np.arange(len(keys)) - first[doc] < length[doc]]
                ends = np.concatenate([[0], np.cumsum(length)])
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(k + np.uint64(7)), dtype=np.uint64)]) for k in (keys, chosen)]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(lo, hi - lo),
                        "n_shingles": pa.array(counts),
                        "set_hash": pa.array(np.diff(sums[0][first]).view(np.int64)),
                        "prefix_hash": pa.array(np.diff(sums[1][ends]).view(np.int64)),
                        "prefix": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(chosen.astype(np.int64))),
                    }
                )

    return prefixes


def prefix_rows(docs: DataFrame, size: int, percent: int, most: int = 200_000) -> DataFrame:
    """Size, hashes and prefix of every document's shingle set.

    ``frequent_shingles`` finds those that a fixed share of all documents hold. Below that share, lists would
    still grow with the number of documents, and the pairs in them with its square. So prefixes are first
    built to count their shingles, then again with those of long lists behind the rarer ones. The first ones
    are longer, as others move up into the places of the shingles put behind.
    """

    def built(last: np.ndarray, percent: int) -> DataFrame:
        order = docs.sparkSession.sparkContext.broadcast(last)
        return docs.mapInArrow(_prefixes(size, percent, order), "doc_id long, n_shingles long, set_hash long, prefix_hash long, prefix array<long>")

    frequent = frequent_shingles(docs, size, most=most)
    counts = built(frequent, percent - 20).select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    long = stage(counts.filter(F.col("n") > SHORT_LIST), "long-lists")
    top = long.orderBy(F.desc("n"), "shingle").limit(len(frequent) + most).collect()
    shingles = np.array([r["shingle"] for r in reversed(top)], np.uint64)
    return stage(built(np.concatenate([shingles[~np.isin(shingles, frequent)], frequent]), percent), "prefixes")


def _packed(keys: np.ndarray) -> bytes:
    """The upper 40 of the shingles' 63 bits."""
    return (keys >> np.uint64(23)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    short = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, 5)
    full = np.zeros((len(short), 8), np.uint8)
    full[:, :5] = short
    return full.view("<u8").ravel()


def _pack_sets(size: int):
    def pack(batches):
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch["text"]):
                keys, first = shingle_sets(hash_words(data, offsets, lower=True), size)
                yield pa.record_batch([batch["node"].slice(lo, hi - lo), pa.array([_packed(k) for k in np.split(keys, first[1:-1])], pa.binary())], names=["node", "shingles"])

    return pack


def _linked(percent: int):
    def linked(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch["set_a"], batch["set_b"], strict=True):
                a, b = _unpacked(a), _unpacked(b)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return linked


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common values of every two sets, by a matrix product over the values that several have."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for lo in range(0, int(shared.sum()), 4096):
        here = (column >= lo) & (column < lo + 4096)
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[here], column[here] - lo] = 1
        common += (part @ part.T).astype(np.int64)
    return common


def _linked_in_blocks(percent: int):
    def linked(nodes: pa.Table) -> pa.Table:
        sets = [_unpacked(s) for s in nodes["shingles"]]
        sizes, common = np.array([len(s) for s in sets]), _common(sets)
        node, label = nodes["node"].to_numpy(), nodes["class"].to_numpy()
        near = 100 * common >= percent * (sizes[:, None] + sizes - common)
        a, b = np.nonzero(near & (label[:, None] < label))
        _, one = np.unique(np.stack([label[a], label[b]]), axis=1, return_index=True)  # one link joins two classes
        return pa.table({"a": node[a[one]], "b": node[b[one]]})

    return linked


def _partnered(percent: int):
    def partnered(nodes: pa.Table) -> pa.Table:
        lists = nodes["lists"].combine_chunks()
        common = _common(np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1]))
        sizes, label = nodes["n_shingles"].to_numpy(), nodes["class"].to_numpy()
        larger, smaller = np.maximum(sizes[:, None], sizes), np.minimum(sizes[:, None], sizes)
        possible = (common >= np.minimum(COMMON, -(-percent * larger // 100))) & (100 * smaller >= percent * larger) & (label[:, None] != label)
        return nodes.select(["pivot", "node"]).filter(pa.array(possible.any(axis=1)))

    return partnered


def _in_blocks(members: DataFrame, size: str) -> DataFrame:
    """The members once for every block that theirs meets (pivot, low, high), with their ``size`` in shingles or lists."""
    enough = F.ceil(F.greatest(F.sum(size) / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_NODES))
    blocks = members.groupBy("pivot").agg(enough.alias("n_blocks"))
    own = join_small(members, blocks, "pivot", "inner").withColumn("own", F.pmod(F.xxhash64("node"), "n_blocks"))
    # Two blocks meet in one task, which also compares the nodes within each.
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1), lambda i: (i != F.col("own")) | (F.col("n_blocks") == 1))
    met = own.withColumn("other", F.explode(others))
    return met.select(*members.columns, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def _with_partner(members: DataFrame, open_lists: DataFrame, percent: int) -> DataFrame:
    """The members that have enough lists in common with another of their pivot's members to be linked with it.

    Only the numbers of each node's lists travel here, far fewer than its shingles.
    """
    ids = F.when(F.col("weight") == 1, F.array("list")).otherwise(F.transform(F.sequence(F.lit(1), F.lit(COMMON)), lambda i: F.xxhash64("list", i)))
    lists = open_lists.groupBy("node").agg(F.flatten(F.collect_list(ids)).alias("lists"))
    rows = stage(members.join(lists, "node").withColumn("n_lists", F.size("lists")), "member-lists")
    found = _in_blocks(rows, "n_lists").groupBy("pivot", "low", "high").applyInArrow(_partnered(percent), "pivot long, node long")
    return members.join(found.distinct(), ["pivot", "node"], "left_semi")


def _block_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the classes of each pivot's members (pivot, node, n_shingles, class), one or more for every two that have any."""
    met = _in_blocks(members, "n_shingles").select("pivot", "low", "high", "node", "class")
    return met.join(sets, "node").groupBy("pivot", "low", "high").applyInArrow(_linked_in_blocks(percent), "a long, b long")


def _open_lists(placed: DataFrame) -> DataFrame:
    """The rows (list, node, class, ...) of the lists that hold several classes, with each list's smallest node and size."""
    open_lists = (
        placed.groupBy("list")
        .agg(F.min("class").alias("low"), F.max("class").alias("high"), F.min("node").alias("pivot"), F.count(F.lit(1)).alias("n_nodes"))
        .filter("low < high")
        .select("list", "pivot", "n_nodes")
    )
    return placed.join(open_lists, "list")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node")))


def _sets_of(nodes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The whole shingle sets of the nodes: (node, shingles)."""
    texts = join_small(docs.select(F.col("doc_id").alias("node"), "text"), stage(nodes.distinct(), "set-nodes"), "node", "left_semi")
    return stage(texts.mapInArrow(_pack_sets(size), "node long, shingles binary"), "shingle-sets")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    both = pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b").join(
        sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a"
    )
    return both.select("a", "b", "set_a", "set_b").mapInArrow(_linked(percent), "a long, b long")


def near_duplicate_classes(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by similar shingle sets, directly or through others.

    Words are lower-cased (A-Z). Two documents are linked when 100 times the common
    shingles are at least ``percent`` times those of either.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest
    doc_id that links lead to, itself included). Documents without words are linked
    with nothing. Rows that repeat an id belong to one class. A row without an id
    takes no part in links and has no class. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = prefix_rows(docs, size, percent)
    used = rows.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    same_set, same_prefix = ["set_hash", "n_shingles"], ["prefix_hash", "n_shingles"]
    nodes = stage(used.groupBy(*same_set).agg(F.min("doc_id").alias("node"), F.min("prefix_hash").alias("prefix_hash")), "nodes")
    groups = stage(nodes.groupBy(*same_prefix).agg(F.min("node").alias("group"), F.count(F.lit(1)).alias("n_nodes")), "groups")

    tokens = (
        used.join(groups, [F.col("doc_id") == F.col("group"), used["prefix_hash"] == groups["prefix_hash"], used["n_shingles"] == groups["n_shingles"]])
        .select("group", F.explode("prefix").alias("list"))
    )
    shared = tokens.groupBy("list").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("list")
    met = tokens.join(shared, "list").withColumn("weight", F.lit(1)).unionByName(
        groups.filter("n_nodes > 1").select("group", F.col("prefix_hash").alias("list"), F.lit(COMMON).alias("weight"))
    )
    members = nodes.join(groups, same_prefix).select("group", "node", "n_shingles")
    lists = stage(met.join(members, "group").select("list", "weight", "node", "n_shingles"), "lists")

    def near_in_size(a: str, b: str) -> Column:
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    def met_often(pairs: DataFrame, n_a: str, n_b: str) -> DataFrame:
        needed = F.least(F.lit(COMMON), F.ceil(F.greatest(n_a, n_b) * percent / 100))
        return pairs.groupBy("a", "b").agg(F.sum("weight").alias("common"), F.min(needed).alias("needed")).filter("common >= needed").select("a", "b")

    pivots = lists.groupBy("list").agg(F.min(F.struct("node", "n_shingles")).alias("pivot"))
    starred = lists.join(pivots, "list").filter((F.col("node") != F.col("pivot.node")) & near_in_size("n_shingles", "pivot.n_shingles"))
    starred = starred.select(F.col("pivot.node").alias("a"), F.col("node").alias("b"), "weight", "n_shingles", F.col("pivot.n_shingles").alias("n_a"))
    first_pairs = stage(met_often(starred, "n_shingles", "n_a"), "pairs")
    links = stage(_verified(first_pairs, _sets_of(_ends(first_pairs), docs, size), percent), "links")
    classes = connected_components(links)

    placed = lists.join(classes, "node", "left").withColumn("class", F.coalesce("label", "node")).select("list", "weight", "node", "n_shingles", "class")
    # Linked nodes of different classes have several open lists in common, so a node with fewer has no link to find.
    needed = F.least(F.lit(COMMON), F.ceil(F.col("n_shingles") * percent / 100))
    met = _open_lists(placed).withColumn("met", F.sum("weight").over(Window.partitionBy("node"))).filter(F.col("met") >= needed)
    open_lists = stage(_open_lists(stage(met.select(placed.columns), "open-lists")), "open-lists")
    short = open_lists.filter(F.col("n_nodes") <= SHORT_LIST)
    other = short.select("list", F.col("node").alias("b"), F.col("n_shingles").alias("n_b"), F.col("class").alias("class_b"))
    apart = short.join(other, "list").filter(
        (F.col("node") < F.col("b")) & (F.col("class") != F.col("class_b")) & near_in_size("n_shingles", "n_b")
    )
    # Two nodes that meet in no long list have all their common lists here.
    rest = stage(met_often(apart.withColumnRenamed("node", "a"), "n_shingles", "n_b").join(first_pairs, ["a", "b"], "left_anti"), "pairs")
    long = open_lists.filter(F.col("n_nodes") > SHORT_LIST).select("pivot", "node", "n_shingles", "class").distinct()
    members = stage(_with_partner(long, open_lists, percent), "members")
    sets = _sets_of(_ends(rest).union(members.select("node")), docs, size)
    more = stage(_verified(rest, sets, percent), "links").union(stage(_block_links(members, sets, percent), "links"))
    if more.limit(1).count():
        classes = connected_components(links.union(more))

    # Equal sets, and rows that repeat an id, join the classes of their nodes.
    joined = used.select("doc_id", *same_set).join(nodes.drop("prefix_hash"), same_set)
    repeated = used.groupBy("doc_id").agg(F.count_distinct("set_hash").alias("n")).filter("n > 1").select("doc_id")
    if repeated.limit(1).count():
        extra = joined.join(repeated, "doc_id").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
        classes = connected_components(links.union(more).union(extra))
    found = joined.join(classes, "node", "left").groupBy("doc_id").agg(F.min(F.coalesce("label", "node")).alias("component_id"))
    return rows.select("doc_id", "n_shingles").join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
