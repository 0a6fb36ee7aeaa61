"""Exact substring deduplication: passages that also stand in an earlier document are removed.

Every run of ``size`` consecutive words is hashed (Rabin-Karp). Spark deals the
hashes out by value, and where one value comes from several documents, all but
the document with the smallest id lose the words of that window. Overlapping
windows merge into maximal intervals.

Hashes travel packed: one row holds the sorted hashes that one batch of texts
has for one bucket. A batch sends only the smallest id of each of its hashes,
so a passage that a third of all documents share arrives once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmart.llm.arrow_text import Words, encoded, mixed, pieces, strings, windows

FLUSH_WINDOWS = 2 << 20
WINDOWS_PER_BUCKET = 4 << 20
BUCKETS_AT_ONCE = FLUSH_WINDOWS // 1024
BYTES_PER_WORD = 5
FOUND = -1  # buckets from here down hold repeats that are already found


def packed(values: np.ndarray) -> bytes:
    """Integers by byte position: first all lowest bytes. Of sorted or small values, the high bytes compress well."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def split_owners(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct hash with its smallest id, sorted by hash; then the pairs with any larger id."""
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order], ids[order]
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    starts = np.flatnonzero(first)
    if len(starts) == len(hashes):
        return hashes, ids, hashes[:0], ids[:0]
    owner = np.minimum.reduceat(ids, starts)
    later = ids > np.repeat(owner, np.diff(np.append(starts, len(hashes))))
    return hashes[starts], owner, hashes[later], ids[later]


def by_document(hashes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """One row per id with its distinct hashes."""
    order = np.lexsort((hashes, ids))
    hashes, ids = hashes[order], ids[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])
    hashes, ids = hashes[new], ids[new]
    starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1)) if len(ids) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(ids))) * 8
    return pa.RecordBatch.from_arrays([pa.array(ids[starts], pa.int64()), strings(hashes.view(np.uint8), sizes, pa.binary())],
                                      ["id", "hashes"])


def by_range(hashes: np.ndarray, n: int) -> Iterator[tuple[int, slice]]:
    """The slices of sorted hashes that fall into each of n equal ranges of 64-bit numbers, empty ones left out."""
    number = ((hashes >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
    cuts = [*np.flatnonzero(np.diff(number)) + 1, len(hashes)]
    start = 0
    for end in cuts if len(hashes) else []:
        yield int(number[start]), slice(start, end)
        start = end


def repeats_by_part(hashes: np.ndarray, ids: np.ndarray, parts: int) -> pa.RecordBatch:
    """Pairs of hash and id, one row for each part of the ids. Their buckets are the numbers from ``FOUND`` down."""
    part = (mixed(ids.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    sizes = np.diff(np.append(starts, len(part))) * 8
    return pa.RecordBatch.from_arrays([pa.array(FOUND - part[starts]), *(strings(x[order].view(np.uint8), sizes, pa.binary()) for x in (hashes, ids))],
                                      ["bucket", "hashes", "ids"])


def dealt(hashes: np.ndarray, ids: np.ndarray, buckets: int, groups: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The smallest id of each hash, by bucket, and the repeats found here, by part.

    Each bucket has several groups; all hashes of one call go to the same one.
    """
    own, owner, later, later_ids = split_owners(hashes, ids)
    group = int(mixed(own[:1])[0] % np.uint64(groups)) if len(own) else 0
    rows = [(b * groups + group, packed(own[x].view(np.int64)), packed(owner[x])) for b, x in by_range(own, buckets)]
    for start in range(0, len(rows), 1000):
        columns = zip(*rows[start:start + 1000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()), strict=True)],
                                         ["bucket", "hashes", "ids"])
    yield repeats_by_part(later, later_ids, parts)


def repeated_windows(docs: DataFrame, size: int, id: str, text: str, windows_per_bucket: int = WINDOWS_PER_BUCKET,
                     buckets_at_once: int = BUCKETS_AT_ONCE) -> DataFrame:
    """Rows ``id, hashes``: the windows of a document that also stand in a document with a smaller id.

    Rows without an id or a text take no part. The number of buckets follows
    the size of the corpus. A batch of texts fills at most ``buckets_at_once``;
    where that is too few, a second shuffle splits them, so that a row holds
    many hashes at any size.
    """
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).dropna()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BYTES_PER_WORD // windows_per_bucket)
    groups = -(-wanted // buckets_at_once)
    first_buckets = -(-wanted // groups)
    buckets = first_buckets * groups
    packed_rows = "bucket long, hashes binary, ids binary"

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, held = [], [], 0
        for batch in batches:
            doc_ids, start = batch["id"].to_numpy(), 0
            for piece in pieces(batch["text"]):
                words = Words.of(piece)
                at, h = windows(words, size)
                hashes.append(h)
                ids.append(doc_ids[start:start + len(piece)][words.text_of[at]])
                start += len(piece)
                held += len(h)
                if held >= FLUSH_WINDOWS:
                    yield from dealt(np.concatenate(hashes), np.concatenate(ids), first_buckets, groups, buckets)
                    hashes, ids, held = [], [], 0
        if held:
            yield from dealt(np.concatenate(hashes), np.concatenate(ids), first_buckets, groups, buckets)

    def gathered(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        rows = [row for batch in batches for row in zip(batch["hashes"].to_pylist(), batch["ids"].to_pylist(), strict=True)]
        return np.concatenate([unpacked(h).view(np.uint64) for h, _ in rows]), np.concatenate([unpacked(i) for _, i in rows])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches)
        if first["bucket"][0].as_py() <= FOUND:
            yield from chain([first], batches)
        else:
            yield from dealt(*gathered(chain([first], batches)), buckets, 1, buckets)

    def later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches)
        if first["bucket"][0].as_py() <= FOUND:
            yield from chain([first], batches)
        else:
            yield repeats_by_part(*split_owners(*gathered(chain([first], batches)))[2:], buckets)

    def per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids = zip(*((b"".join(batch["hashes"].to_pylist()), b"".join(batch["ids"].to_pylist())) for batch in batches), strict=True)
        yield by_document(np.frombuffer(b"".join(hashes), np.uint64), np.frombuffer(b"".join(ids), np.int64))

    by_bucket = rows.mapInArrow(hashed, packed_rows)
    if groups > 1:
        by_bucket = by_bucket.groupBy("bucket").applyInArrow(split, packed_rows)
    return (by_bucket.groupBy("bucket").applyInArrow(later_copies, packed_rows)
            .groupBy("bucket").applyInArrow(per_document, "id long, hashes binary"))


def without_windows(text: Column, hashes: Column, size: int) -> Column:
    """What is left of a text without the windows of the given hashes.

    A struct of ``n_words``, ``n_removed``, ``removed`` (maximal intervals of
    word positions, end excluded) and ``text`` (kept words, joined by one space).
    """
    kind = "n_words long, n_removed long, removed array<struct<start:long,end:long>>, text string"

    def cut(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        words = Words.of(texts)
        covered = np.zeros(len(words) + 1, np.int64)
        lists = encoded(dropped)
        drop = np.frombuffer(b"".join(lists), np.uint64)
        if len(drop):
            n = [len(x) // 8 for x in lists]
            at, h = windows(words, size)
            # With the number of its text mixed in, a hash matches only those listed for this text.
            hit = at[np.isin(h ^ mixed(words.text_of[at].astype(np.uint64)), drop ^ mixed(np.repeat(np.arange(len(n)), n).astype(np.uint64)))]
            covered[hit] += 1
            covered[hit + size] -= 1
        gone = np.cumsum(covered)[:-1] > 0
        data, sizes = words.joined(~gone)
        # Edges of the intervals; one never reaches from a text into the next.
        new_text = np.zeros(len(words) + 1, bool)
        new_text[words.bounds] = True
        before, after = np.append(False, gone), np.append(gone, False)
        starts = np.flatnonzero(after & (~before | new_text))
        ends = np.flatnonzero(before & (~after | new_text))
        per_text = np.searchsorted(starts, words.bounds).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(starts - words.bounds[words.text_of[starts]]),
                                            pa.array(ends - words.bounds[words.text_of[starts]])], ["start", "end"])
        removed = np.diff(np.append(0, np.cumsum(gone))[words.bounds])
        ends_with_space = np.zeros(len(data), bool)
        ends_with_space[np.cumsum(sizes)[sizes > 0] - 1] = True
        return pa.StructArray.from_arrays(
            [pa.array(words.per_text), pa.array(removed), pa.ListArray.from_arrays(pa.array(per_text), spans),
             strings(data[~ends_with_space], np.maximum(sizes - 1, 0), pa.string())],
            ["n_words", "n_removed", "removed", "text"])

    @F.arrow_udf(kind)
    def clean(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, dropped in batches:
            done, start = [], 0
            for piece in pieces(texts):
                done.append(cut(piece, dropped.slice(start, len(piece))))
                start += len(piece)
            yield pa.concat_arrays(done or [cut(texts, dropped)])

    return clean(text, hashes)


def remove_repeats(docs: DataFrame, size: int = 13, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word that a window shared with an earlier document covers.

    Keeps all rows and columns and adds ``cleaned`` (see ``without_windows``).
    Documents are ordered by their integer id. Rows with the same id are one
    document: they keep what only they share. A null or empty text has no
    words; a row without an id stays as it is and takes nothing from others.
    """
    repeats = repeated_windows(docs, size, id, text).toDF("_repeats_of", "_hashes")
    return (docs.join(repeats, docs[id].cast("long") == repeats["_repeats_of"], "left")
            .withColumn("cleaned", without_windows(F.col(text).cast("string"), F.col("_hashes"), size))
            .drop("_repeats_of", "_hashes"))
