"""Collocations: phrases whose words stand together more often than their parts explain.

Every run of up to four words is a suffix of a piece of text, cut off at that
length. Tasks send the suffixes on by their leading words, so that all suffixes
with the same beginning meet. There a multikey quicksort parts them by one word
after the other into smaller, equal and larger ones. The size of an equal part
is the count of the phrase that its suffixes begin with, and a part that is too
small for a frequent phrase isn't sorted any further.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grainmart.llm.arrow_text import BYTES, LOWER, encoded, mixed, slice_sums
from grainmart.sources.store import checkpointed

UNKNOWN = "und"
MAX_WORDS = 4
TEXT_BYTES = 8 << 20
ROUTES = 2048  # that a task deals its suffixes to at once
#: For each level of dealing out, the number of leading words that decide. Only routes that got too many suffixes go on to the next.
LEVELS = (2, 2, 2, 3, 4)
SUFFIXES_PER_ROUTE = 2_000_000
BREAKS = re.compile(rb"[.,;:!?\x0A-\x0D]")
ENDS_PIECE = np.array([bool(BREAKS.match(bytes([b]))) for b in range(256)])
IN_WORD = ~ENDS_PIECE & (BYTES != 0x20) & (BYTES != 0x09)
PACKED = "lang string, words int, level int, route int, suffixes binary, counts binary"


def cut(text: bytes, size: int = TEXT_BYTES) -> Iterator[np.ndarray]:
    """The text in parts of about ``size`` bytes that end where a piece ends."""
    start = 0
    while start < len(text):
        end = BREAKS.search(text, start + size)
        stop = end.end() if end else len(text)
        yield np.frombuffer(text, np.uint8, stop - start, start)
        start = stop


def suffixes(data: np.ndarray, whole_pieces: bool = False) -> tuple[np.ndarray, pa.Array]:
    """A row for each word with the numbers of this and the next words of its piece (-1 after its end), and the distinct words.

    With ``whole_pieces``, only the first word of each piece has a row.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[False], IN_WORD[data], [False]]).astype(np.int8)))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data[IN_WORD[data]])]).dictionary_encode()
    numbers = words.indices.to_numpy()
    piece = np.cumsum(ENDS_PIECE[data], dtype=np.int32)[starts]
    found = np.full((len(starts), MAX_WORDS), -1, np.int32)
    for k in range(min(MAX_WORDS, len(starts))):
        same = piece[k:] == piece[:len(piece) - k]
        found[:len(same), k][same] = numbers[k:][same]
    return (found[np.diff(piece, prepend=-1) != 0] if whole_pieces else found), words.dictionary


def routes(rows: np.ndarray, words: pa.Array, level: int) -> np.ndarray:
    """A number below ``ROUTES`` for each suffix that depends on its leading words and the level."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[:len(words) + 1].astype(np.int64) if len(words) else np.zeros(1, np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[:ends[-1]]
    hashes = np.append(mixed(slice_sums(data.astype(np.uint64) + np.uint64(1), ends[:-1], ends[1:])), np.uint64(0))
    total = np.full(len(rows), level + 1, np.uint64)
    for k in range(LEVELS[level]):
        total = mixed(total * np.uint64(31) + hashes[rows[:, k]])
    return (total >> np.uint64(32)).astype(np.int64) % ROUTES


def packed(rows: np.ndarray, counts: np.ndarray, words: pa.Array, lang: str, level: int, n_words: int) -> Iterator[pa.RecordBatch]:
    """Equal suffixes once with their count, in one row for each route: a line of text for each suffix."""
    if not len(rows):
        return
    route, size = routes(rows, words, level), len(words) + 1
    # The last two words, then the first two, then the route: two sort keys that fit 64 bits.
    low, high = (rows[:, 2] + 1) * np.int64(size) + rows[:, 3] + 1, rows[:, 0] * np.int64(size) + rows[:, 1] + 1
    order = np.lexsort((low, high, route))
    low, high, route = low[order], high[order], route[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(low) != 0) | (np.diff(high) != 0)]))
    totals = np.add.reduceat(counts[order], first)
    lines = [words.take(pa.array(column, mask=column < 0)) for column in rows[order[first]].T]
    text = pc.binary_join_element_wise(pc.binary_join_element_wise(*lines, b" ", null_handling="skip"), b"", b"\n")
    ends = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1]
    starts = np.flatnonzero(np.diff(route[first], prepend=-1))
    limits = np.append(starts, len(first))
    n = len(starts)
    parts = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends[limits].copy()), text.buffers()[2]])
    sizes = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((limits * 8).astype(np.int32)), pa.py_buffer(totals.astype(np.int64))])
    yield pa.RecordBatch.from_arrays(
        [pa.array([lang] * n), *(pa.array(np.full(n, x, np.int32)) for x in (n_words, level)), pa.array(route[first[starts]].astype(np.int32)), parts, sizes],
        ["lang", "words", "level", "route", "suffixes", "counts"])


def frequent_beginnings(rows: np.ndarray, counts: np.ndarray, min_count: int, shortest: int, complete: int) -> Iterator[tuple[np.ndarray, int]]:
    """Multikey quicksort: each beginning of the suffixes that has ``shortest`` words or more, with its count.

    Those with fewer than ``min_count`` are left out, unless they are shorter than
    ``complete`` words: such beginnings have further suffixes elsewhere. Each step
    splits all parts that are left at once, every part by a pivot of its own.
    """
    order = np.random.default_rng(0).permutation(len(rows))  # so that the last suffix of a part is a random pivot
    rows, counts = rows[order], counts[order]
    part, depth = np.zeros(len(rows), np.int64), np.zeros(1, np.int64)
    while len(rows):
        words = rows[np.arange(len(rows)), depth[part]]
        pivots = np.empty(len(depth), np.int32)
        pivots[part] = words
        own = pivots[part]
        part = 3 * part + 1 + (words > own) - (words < own)
        totals = np.bincount(part, counts, 3 * len(depth)).astype(np.int64)
        equal = np.tile([False, True, False], len(depth))
        depth = np.repeat(depth, 3) + equal
        word_ends = equal & (np.repeat(pivots, 3) < 0)
        example = np.zeros(len(depth), np.int64)
        example[part] = np.arange(len(rows))
        for i in np.flatnonzero(equal & ~word_ends & (depth >= shortest) & ((totals >= min_count) | (depth < complete))):
            yield rows[example[i], :depth[i]], int(totals[i])
        keep = (totals > 0) & (depth < MAX_WORDS) & ~word_ends & ((totals >= min_count) | (depth + 1 < complete))
        left = keep[part]
        rows, counts, part, depth = rows[left], counts[left], (np.cumsum(keep) - 1)[part[left]], depth[keep]


def phrase_counts(docs: DataFrame, min_count: int, text: str, lang: str) -> DataFrame:
    """Rows ``lang, phrase, n``: phrases of up to four words that occur ``min_count`` times, and the empty phrase, which every word has."""
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).cast("string").alias("text")).dropna()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in pc.unique(batch["lang"]).to_pylist():
                own = encoded(batch["text"].filter(pc.equal(batch["lang"], name)))
                for data in cut(b"\n".join(own)):
                    found, words = suffixes(LOWER[data])
                    single = np.full((len(words), MAX_WORDS), -1, np.int32)
                    single[:, 0] = np.arange(len(words))
                    yield from packed(single, np.bincount(found[:, 0], minlength=len(words)), words, name, 0, 1)
                    several = found[found[:, 1] >= 0]
                    yield from packed(several, np.ones(len(several), np.int64), words, name, 0, 2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, key = [], 0, None
        for batch in batches:
            key = key or tuple(batch[c][0].as_py() for c in ("lang", "words", "level"))
            held += zip(batch["suffixes"].to_pylist(), batch["counts"].to_pylist(), strict=True)
            size += sum(len(c) // 8 for _, c in held[-len(batch):])
            if size > SUFFIXES_PER_ROUTE and key[2] + 1 < len(LEVELS):
                yield from onward(key, held)
                held = []
        if size > SUFFIXES_PER_ROUTE and key[2] + 1 < len(LEVELS):
            yield from onward(key, held)
        else:
            yield from counted(key, held)

    def load(held: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        found, words = suffixes(np.frombuffer(b"".join(s for s, _ in held), np.uint8), whole_pieces=True)
        return found, np.frombuffer(b"".join(c for _, c in held), np.int64), words

    def onward(key: tuple[str, int, int], held: list[tuple[bytes, bytes]]) -> Iterator[pa.RecordBatch]:
        if held:
            found, counts, words = load(held)
            for batch in packed(found, counts, words, key[0], key[2] + 1, key[1]):
                yield with_phrases(batch, [None] * len(batch), [None] * len(batch))

    def counted(key: tuple[str, int, int], held: list[tuple[bytes, bytes]]) -> Iterator[pa.RecordBatch]:
        found, counts, words = load(held)
        complete = LEVELS[key[2]] if key[1] > 1 else 1
        phrases, totals = [b""] if key[1] == 1 else [], [int(counts.sum())] if key[1] == 1 else []
        texts = words.to_pylist()
        for numbers, total in frequent_beginnings(found, counts, min_count, key[1], complete):
            phrases.append(b" ".join([texts[i] for i in numbers]))
            totals.append(total)
        n = len(phrases)
        none = pa.RecordBatch.from_arrays([pa.array([key[0]] * n, pa.string()), *[pa.nulls(n, pa.int32())] * 3, *[pa.nulls(n, pa.binary())] * 2],
                                          ["lang", "words", "level", "route", "suffixes", "counts"])
        yield with_phrases(none, phrases, totals)

    def with_phrases(batch: pa.RecordBatch, phrases: list, totals: list) -> pa.RecordBatch:
        columns = [*batch.columns, pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "phrase", "n"])

    waiting, done = rows.mapInArrow(deal, PACKED), []
    for _ in LEVELS:
        found = checkpointed(waiting.groupBy("lang", "words", "level", "route").applyInArrow(count, f"{PACKED}, phrase string, n long"))
        done.append(found.where("phrase IS NOT NULL").select("lang", "phrase", "n"))
        waiting = found.where("phrase IS NULL").drop("phrase", "n")
        if waiting.isEmpty():
            break
    every = done[0]
    for part in done[1:]:
        every = every.unionByName(part)
    return every.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def phrases(docs: DataFrame, min_count: int = 30, top: int = 2000, covered: int = 80, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase with ``a`` occurrences is cut in two where that gives the lowest
    score, 2000000 * a / (l + r) rounded down, for parts that occur ``l`` and
    ``r`` times; ``n`` counts all words. A phrase is left out if a longer one
    contains it and has ``covered`` percent of its occurrences or more. Words are
    compared with A-Z in lower case, and a phrase never reaches over a
    punctuation mark or a line's end. Documents without a language form one of
    their own, ``und``; those without a text add nothing.
    """
    counts = checkpointed(phrase_counts(docs, min_count, text, lang))
    words = F.split("phrase", " ")
    candidates = counts.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    def joined(first: F.Column, n: F.Column) -> F.Column:
        return F.array_join(F.slice("words", first, n), " ")

    size = F.size("words")
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.struct(
        k.alias("k"), joined(F.lit(1), k).alias("head"), joined(k + 1, size - k).alias("tail")))).alias("cut")).select("*", "cut.*").drop("cut")
    heads, tails = (counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)) for part, n in (("head", "l"), ("tail", "r")))
    a, both = (c.cast("decimal(20,0)") for c in (F.col("a"), F.col("l") + F.col("r")))
    score = F.call_function("div", a * F.lit(2_000_000).cast("decimal(7,0)"), both)
    scored = (cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.*"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: joined(i, n))))
    longer = (candidates.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longest")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longest") < covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    n = counts.where("phrase = ''").select("lang", "n")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).join(n, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
