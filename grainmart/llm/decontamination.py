"""Benchmark decontamination with an FM-index of each piece of the training texts.

Test phrases are runs of consecutive words of the benchmark's items. A piece of
the corpus becomes a sequence of word numbers; words that no phrase has are
separators, which no search crosses. Its Burrows-Wheeler transform lies in a
wavelet matrix, whose ranks narrow down all phrases at once, last word first.
Sampled suffix positions tell where the matches stand, and overlapping matches
merge into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmart.llm.arrow_text import ALPHANUMERIC, Words, pieces
from grainmart.sources.store import checkpointed

SAMPLE_EVERY = 8
TEST_WORDS_AT_ONCE = 1_000_000  # about 100 MB of search data in each Python worker
FOUND = "n_words long, n_hit long, spans array<struct<start:long,end:long,first_word:long,end_word:long>>, items array<string>"
SPACES = "".join(map(chr, range(0x30))) + "".join(map(chr, [*range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in their order. Symbol 0 ends a suffix; the last symbol must be 0.

    Doubles the compared length each round, and sorts only suffixes that are still tied.
    """
    n = len(symbols)
    ends = np.cumsum(symbols == 0)
    rank = np.where(symbols == 0, ends - 1, symbols.astype(np.int64) + ends[-1])
    order = np.argsort(rank, kind="stable")
    rows, key, length = np.arange(n), rank[order], 0
    while True:
        new = np.ones(len(rows), bool)
        new[1:] = key[1:] != key[:-1]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(rows)))
        rank[order[rows]] = np.repeat(rows[starts], sizes)
        rows = rows[np.repeat(sizes > 1, sizes)]
        if not len(rows):
            return order
        length = 2 * length or 1
        at = order[rows]
        key = rank[at] * n + rank[at + length]
        by_key = np.argsort(key, kind="stable")
        order[rows], key = at[by_key], key[by_key]


class FMIndex:
    """Backward search over word numbers. Symbol 0 separates; the last symbol must be 0."""

    def __init__(self, symbols: np.ndarray) -> None:
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        #: Positions to stop at: every eighth, and all behind a separator, as no step leads over one.
        sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.sampled, self.samples = np.append(0, np.cumsum(sampled)), order[sampled]
        self.levels = []
        rows = self.last
        for bit in reversed(range(int(symbols.max(initial=0)).bit_length())):
            ones = (rows >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(~ones, dtype=np.int32))))
            rows = np.concatenate([rows[~ones], rows[ones]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before the row."""
        start, end = np.zeros_like(row), row
        for bit, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number of the phrase, start position) of all matches. All phrases have the same length."""
        alive = np.flatnonzero((phrases < len(self.first_row) - 1).all(axis=1))
        c = phrases[alive, -1]
        low, high = self.first_row[c], self.first_row[c + 1]
        for i in range(phrases.shape[1] - 2, -1, -1):
            alive, low, high = (x[high > low] for x in (alive, low, high))
            c = phrases[alive, i]
            low, high = self.first_row[c] + self.rank(c, low), self.first_row[c] + self.rank(c, high)
        n = np.maximum(high - low, 0)
        rows = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        return np.repeat(alive, n), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        position, steps, open_ = np.empty(len(rows), np.int64), 0, np.arange(len(rows))
        while len(open_):
            known = self.sampled[rows + 1] > self.sampled[rows]
            position[open_[known]] = self.samples[self.sampled[rows[known]]] + steps
            open_, rows = open_[~known], rows[~known]
            rows = self.first_row[self.last[rows]] + self.rank(self.last[rows], rows)
            steps += 1
        return position


class Phrases:
    """Windows of ``size`` words of the benchmark items, as numbers; shorter items are one window."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int) -> None:
        words = Words.of(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
        self.vocabulary, codes = np.unique(words.hashes(), return_inverse=True)
        self.ids = [i for i, _ in items]
        self.by_length: list[tuple[np.ndarray, list[list[int]]]] = []
        lengths = np.minimum(words.per_text, size)
        for length in np.unique(lengths[lengths > 0]).tolist():
            texts = np.flatnonzero(lengths == length)
            starts = np.concatenate([np.arange(words.bounds[t], words.bounds[t + 1] - length + 1) for t in texts])
            phrases, which = np.unique(codes[starts[:, None] + np.arange(length)] + 1, axis=0, return_inverse=True)
            owners: list[list[int]] = [[] for _ in phrases]
            for phrase, item in {(int(p), int(t)) for p, t in zip(which.ravel(), words.text_of[starts], strict=True)}:
                owners[phrase].append(item)
            self.by_length.append((phrases, owners))

    def numbers(self, words: Words) -> np.ndarray:
        """The number of each word in the phrases' vocabulary, 0 for all others."""
        if not len(self.vocabulary):
            return np.zeros(len(words), np.int64)
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def find(texts: pa.Array, phrases: Phrases) -> pa.Array:
    """Index the texts and report each one's matches (see ``contamination``)."""
    words = Words.of(texts, ALPHANUMERIC, lower=True)
    n = len(words)
    # A separator stands before each text; of several in a row, one is enough.
    symbols = np.insert(phrases.numbers(words), words.bounds[:-1], 0)
    word_at = np.insert(np.arange(n), words.bounds[:-1], -1)
    keep = np.ones(len(symbols) + 1, bool)
    keep[1:-1] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    symbols, word_at = np.append(symbols, 0)[keep], np.append(word_at, -1)[keep]
    index = FMIndex(symbols)
    covered = np.zeros(n + 1, np.int64)
    items: set[tuple[int, int]] = set()
    text_of = words.text_of
    for group, owners in phrases.by_length:
        phrase, position = index.search(group)
        first = word_at[position]
        np.add.at(covered, first, 1)
        np.subtract.at(covered, first + group.shape[1], 1)
        found = np.unique(np.stack([text_of[first], phrase], axis=1), axis=0) if len(first) else []
        items |= {(t, item) for t, p in map(tuple, found) for item in owners[p]}
    hit = np.cumsum(covered)[:-1] > 0
    names: list[set[str]] = [set() for _ in range(len(texts))]
    for t, item in items:
        if phrases.ids[item] is not None:
            names[t].add(phrases.ids[item])
    new_text = np.zeros(n + 1, bool)
    new_text[words.bounds] = True
    before, after = np.append(False, hit), np.append(hit, False)
    starts, ends = np.flatnonzero(after & (~before | new_text)), np.flatnonzero(before & (~after | new_text))
    # Byte offsets of the spans within their own texts.
    origin = np.cumsum([0, *(len(x) + 1 for x in texts.fill_null("").cast(pa.binary()).to_pylist())])[text_of[starts]]
    first_word = words.bounds[text_of[starts]]
    spans = pa.StructArray.from_arrays(
        [pa.array(x) for x in (words.starts[starts] - origin, words.ends[ends - 1] - origin, starts - first_word, ends - first_word)],
        ["start", "end", "first_word", "end_word"])
    per_text = pa.array(np.searchsorted(starts, words.bounds).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.array(words.per_text), pa.array(np.diff(np.append(0, np.cumsum(hit))[words.bounds])),
         pa.ListArray.from_arrays(per_text, spans), pa.array([sorted(x) for x in names], pa.list_(pa.string()))],
        ["n_words", "n_hit", "spans", "items"])


def search(text: Column, phrases: Phrases) -> Column:
    """Matches of the phrases in a text (see ``contamination``)."""

    @F.arrow_udf(FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([find(piece, phrases) for piece in pieces(texts)] or [find(texts, phrases)])

    return found(text.cast("string"))


def together(a: Column, b: Column) -> Column:
    """Matches of two sets of phrases in the same text, as if they had been searched at once."""

    def add(done: Column, s: Column) -> Column:
        last, rest = F.element_at(done, -1), F.slice(done, 1, F.size(done) - 1)
        wider = F.struct(last["start"], F.greatest(last["end"], s["end"]).alias("end"), last["first_word"], F.greatest(last["end_word"], s["end_word"]).alias("end_word"))
        return F.when(F.size(done) == 0, F.array(s)).when(s["first_word"] <= last["end_word"], F.concat(rest, F.array(wider))).otherwise(F.concat(done, F.array(s)))

    kind = "array<struct<start:bigint,end:bigint,first_word:bigint,end_word:bigint>>"
    spans = F.aggregate(F.array_sort(F.concat(a["spans"], b["spans"])), F.array().cast(kind), lambda done, s: add(done, s).cast(kind))
    n_hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return F.struct(a["n_words"].alias("n_words"), n_hit.alias("n_hit"), spans.alias("spans"), F.array_sort(F.array_union(a["items"], b["items"])).alias("items"))


def phrases_of(benchmark: DataFrame, size: int, id: str, text: str, longest: int) -> DataFrame:
    """Rows ``id, text, n``: the items and their numbers of words. Longer ones are cut into parts that have the same windows."""
    words = F.filter(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), lambda w: w != "")
    items = benchmark.select(F.col(id).cast("string").alias("id"), F.col(text).cast("string").alias("text")).distinct().withColumn("words", words)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)), F.lit(longest))
    part = F.array_join(F.slice("words", F.col("start"), longest + size - 1), " ")
    n = F.size("words")
    return items.where(n > 0).select("id", "text", "words", n.alias("n"), F.explode(starts).alias("start")).select(
        "id", F.when(F.col("n") < longest + size, F.col("text")).otherwise(part).alias("text"), F.least("n", F.lit(longest + size - 1)).alias("n"))


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, text: str = "text", id: str = "item_id", test_text: str = "text",
                  found: str = "found", words_at_once: int = TEST_WORDS_AT_ONCE) -> DataFrame:
    """Add a column that tells where each text repeats test phrases.

    A struct of ``n_words``, ``n_hit`` (words inside any match), ``spans`` (merged
    matches as byte offsets into the UTF-8 text and as word numbers, ends excluded) and
    ``items`` (sorted ids, as strings, of the items that match). Words are runs
    of digits, letters and characters beyond ASCII, without regard to the case
    of A-Z. Null and empty texts have no words; items without words match nothing.

    The phrases go to every executor. Those of a benchmark with more than
    ``words_at_once`` words go there in parts, one after the other, and each
    part's matches are merged with the earlier ones.
    """
    items = phrases_of(benchmark, size, id, test_text, max(1, words_at_once // 10))
    parts = -(-(items.agg(F.sum("n")).first()[0] or 1) // words_at_once)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part) if parts > 1 else items
        matches = search(F.col(text), Phrases([tuple(r) for r in own.select("id", "text").collect()], size))
        if part:
            docs = docs.withColumn("_more", matches).withColumn(found, together(F.col(found), F.col("_more"))).drop("_more")
        else:
            docs = docs.withColumn(found, matches)
        if parts > 1:
            docs = checkpointed(docs)
    return docs


def is_contaminated(found: Column, one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` stands inside a match."""
    return (found["n_hit"] > 0) & (one_in * found["n_hit"] >= found["n_words"])
