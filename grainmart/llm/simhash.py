"""Near-duplicate documents by SimHash, searched with BK-trees.

A BK-tree keeps each fingerprint's children by their Hamming distance to it, so
that a search within a radius follows only the edges whose distance can still
lead to a match. Fingerprints are first grouped by shared bits: of five blocks
of bits, two fingerprints that differ in at most three bits agree in two. Each
group has its own trees, of bounded size; a large group is split into several
trees, and all its fingerprints search each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmart.llm.arrow_text import Words, pieces
from grainmart.llm.components import connected_components
from grainmart.sources.store import checkpointed

SEED = 42
TREE_SIZE = 8192
PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """64-bit SimHash of a text's shingles of words, A-Z taken as a-z.

    Texts of fewer words are one shingle; a text without words, or null, has fingerprint 0.
    """

    def of(texts: pa.Array) -> np.ndarray:
        words = Words.of(texts, lower=True)
        data, sizes = words.joined(np.ones(len(words), bool))
        lengths = words.ends - words.starts + 1
        ends = np.cumsum(lengths) - 1
        starts = ends + 1 - lengths
        n = words.per_text
        shingles = np.where(n > 0, np.maximum(n - shingle + 1, 1), 0)
        first = np.cumsum(np.append(0, shingles))
        at = np.arange(first[-1]) - np.repeat(first[:-1] - words.bounds[:-1], shingles)
        last = np.minimum(at + shingle, np.repeat(words.bounds[1:], shingles)) - 1
        raw, digest = data.tobytes(), xxhash.xxh64_intdigest
        hashes = np.array([digest(raw[a:b], SEED) for a, b in zip(starts[at].tolist(), ends[last].tolist(), strict=True)], np.uint64)
        out = np.zeros(len(texts), np.uint64)
        some = np.flatnonzero(shingles)
        if len(some):
            bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts = np.add.reduceat(bits, first[some], axis=0, dtype=np.int32)
            out[some] = np.packbits(2 * counts > shingles[some, None], axis=1, bitorder="little").view("<u8").ravel()
        return out

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0, np.uint64), *map(of, pieces(texts))]).view(np.int64))

    return simhash(text)


class Forest:
    """One BK-tree for each group, in arrays. Values of one group must be distinct."""

    def __init__(self, values: np.ndarray, groups: np.ndarray) -> None:
        self.values = values
        self.groups, self.roots = np.unique(groups, return_index=True)
        parent = self.roots[np.searchsorted(self.groups, groups)]
        edge = np.full(len(values), -1, np.int64)  # parent * 65 + distance to it
        left = np.flatnonzero(parent != np.arange(len(values)))
        while len(left):
            # The first value at a distance becomes the parent's child; the others go on below it.
            key = parent[left] * 65 + np.bitwise_count(values[left] ^ values[parent[left]])
            _, first, which = np.unique(key, return_index=True, return_inverse=True)
            edge[left[first]] = key[first]
            parent[left] = left[first][which]
            left = np.delete(left, first)
        self.order = np.argsort(edge, kind="stable")
        self.edges = edge[self.order]

    def within(self, values: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (number of the searched value, number of the tree's value) within the radius."""
        at = np.searchsorted(self.groups, groups)
        has_tree = (at < len(self.groups)) & (self.groups[np.minimum(at, len(self.groups) - 1)] == groups)
        query = np.flatnonzero(has_tree)
        node = self.roots[at[query]]
        found = []
        while len(query):
            distance = np.bitwise_count(values[query] ^ self.values[node]).astype(np.int64)
            hit = distance <= radius
            found.append((query[hit], node[hit]))
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0), "left")
            high = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), "right")
            n = high - low
            query = np.repeat(query, n)
            node = self.order[np.arange(len(query)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (query, node)


def merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the classes of a[i] and b[i]; the smaller label stays."""
    pairs = np.unique(np.stack([labels[a], labels[b]], axis=1), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    if not len(pairs):
        return labels
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while x in above:
            if above[x] in above:
                above[x] = above[above[x]]
            x = above[x]
        return x

    for x, y in pairs.tolist():
        x, y = top(x), top(y)
        if x != y:
            above[max(x, y)] = min(x, y)
    known = np.array(sorted(above))
    to = np.array([top(x) for x in known.tolist()])
    at = np.minimum(np.searchsorted(known, labels), len(known) - 1)
    return np.where(known[at] == labels, to[at], labels)


def link(values: np.ndarray, groups: np.ndarray, in_tree: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values of a group that lie within the radius of its tree's values, one per value at most."""
    labels = np.arange(len(values))
    members = np.flatnonzero(in_tree)
    forest = Forest(values[members], groups[members])
    sizes = np.bincount(np.searchsorted(forest.groups, groups[members]), minlength=len(forest.groups))
    at = np.minimum(np.searchsorted(forest.groups, groups), len(sizes) - 1)
    blocks = np.cumsum(sizes[at]) // PAIRS_AT_ONCE
    for block in np.split(np.arange(len(values)), np.flatnonzero(np.diff(blocks)) + 1):
        query, node = forest.within(values[block], groups[block], radius)
        labels = merged(labels, block[query], members[node])
    moved = np.flatnonzero(labels != np.arange(len(values)))
    return values[moved], values[labels[moved]]


def near_links(fingerprints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """Links ``a, b`` that connect exactly what pairs of fingerprints within the radius connect.

    ``fingerprints`` has one distinct, non-null column ``fingerprint``.
    """
    agree = blocks - radius
    if agree < 1:
        raise ValueError("the radius must be smaller than the number of blocks")
    cuts = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (cuts[i + 1] - cuts[i])) - 1) << cuts[i] for i in c) for c in combinations(range(blocks), agree)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    keyed = fingerprints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    shared = keyed.groupBy("mask", "bits").count().where("count > 1")
    trees = F.ceil(F.col("count") / TREE_SIZE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), trees).cast("int")
    members = (keyed.join(shared, ["mask", "bits"])
               .select("fingerprint", F.xxhash64("mask", "bits").alias("group"), own.alias("own"),
                       F.explode(F.sequence(F.lit(0), trees - 1)).alias("tree"))
               .select("fingerprint", "group", "tree", (F.col("own") == F.col("tree")).alias("in_tree")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches):
            values = rows["fingerprint"].to_numpy().view(np.uint64)
            group, tree = rows["group"].to_numpy(), rows["tree"].to_numpy()
            number = np.cumsum(np.append(0, (np.diff(group) != 0) | (np.diff(tree) != 0)))
            a, b = link(values, number, rows["in_tree"].to_numpy(zero_copy_only=False), radius)
            yield pa.RecordBatch.from_pydict({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    return (members.repartition("group", "tree").sortWithinPartitions("group", "tree")
            .mapInArrow(search, "a long, b long").distinct())


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by group and tree, cut anew so that no tree is split."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        group, tree = table["group"].to_numpy(), table["tree"].to_numpy()
        changes = np.flatnonzero((np.diff(group) != 0) | (np.diff(tree) != 0))
        cut = int(changes[-1]) + 1 if len(changes) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row ``id, fingerprint, component_id`` for each document.

    Documents belong together if a chain of fingerprints links them, each within
    ``radius`` bits of the next. ``component_id`` is the smallest id of the group,
    the document's own if it has no partner (null if no document of it has an id).
    Texts without words have fingerprint 0 and link like any other. Repeated
    rows give repeated results.
    """
    prints = checkpointed(docs.select(F.col(id).alias("id"), fingerprint(F.col(text).cast("string"), shingle).alias("fingerprint")))
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    label = connected_components(near_links(first.select("fingerprint"), radius))
    groups = (first.join(label, first["fingerprint"] == label["node"], "left")
              .select("fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first_id"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(groups.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("id", "fingerprint", "component_id"))
