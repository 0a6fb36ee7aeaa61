"""Toxicity with a factorization machine over hashed terms.

A term is a word or the beginning of one, so that inflected forms share terms.
Terms are hashed to cells. The score of a text is the logistic function of a
bias, a weight for each cell that it has, and the inner product of the two
factor vectors for each pair of its cells: a pair such as an insult and the
mention of a group can weigh more than both alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainmart.llm.arrow_text import BYTES, Words, mixed, pieces, slice_sums

CELL_BITS = 20
#: Letters of lower-cased texts; all else separates words.
LETTERS = (BYTES >= 0x80) | ((BYTES >= 0x61) & (BYTES <= 0x7A))
#: Lengths in bytes of the word beginnings that are terms.
BEGINNINGS = (4, 5, 6, 7, 8, 10)


def term_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and cell of every term of every word, repeats included."""
    words = Words.of(texts, LETTERS)
    letters, text_of, size = words.data.astype(np.uint64) + np.uint64(1), words.text_of, words.ends - words.starts
    found = [(text_of, mixed(slice_sums(letters, words.starts, words.ends)))]
    for n in BEGINNINGS:
        long = size > n
        starts = words.starts[long]
        found.append((text_of[long], mixed(slice_sums(letters, starts, starts + n) + np.uint64(n))))
    cells = np.concatenate([h for _, h in found]) >> np.uint64(64 - CELL_BITS)
    return np.concatenate([t for t, _ in found]), cells.astype(np.int64)


def distinct_pairs(texts: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of text and cell once, in order."""
    return np.divmod(np.unique((texts << CELL_BITS) | cells), 1 << CELL_BITS)


@dataclass
class FactorizationMachine:
    """Bias, and weight and factor vector of every chosen cell; ``place`` is a cell's row, or -1 for all others."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, texts: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of n texts that have the cells at the given rows, and the sum of each text's factor vectors."""
        own = self.factors[rows]
        sums = np.stack([np.bincount(texts, x, n) for x in own.T], 1)
        squares = np.bincount(texts, (own ** 2).sum(1), n)
        return self.bias + np.bincount(texts, self.weights[rows], n) + ((sums ** 2).sum(1) - squares) / 2, sums

    def scores(self, texts: pa.Array) -> np.ndarray:
        numbers, cells = term_cells(texts)
        known = self.place[cells] >= 0
        numbers, cells = distinct_pairs(numbers[known], cells[known])
        return sigmoid(self.margins(numbers, self.place[cells], len(texts))[0])

    @classmethod
    def fit(cls, chosen: np.ndarray, texts: np.ndarray, cells: np.ndarray, labels: np.ndarray, n_factors: int = 8,
            steps: int = 120, rate: float = 0.05, penalty: float = 0.0003) -> FactorizationMachine:
        """Minimise log loss with Adam steps over all texts. ``texts`` and ``cells`` are the chosen cells of each text."""
        place = np.full(1 << CELL_BITS, -1, np.int32)
        place[chosen] = np.arange(len(chosen))
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        start = np.random.default_rng(0).normal(0, 0.05, (len(chosen), n_factors))
        machine = cls(place, float(np.log(share / (1 - share))), np.zeros(len(chosen)), start)
        rows, n = place[cells], len(labels)
        mean, spread = (np.zeros((len(chosen), n_factors + 1)) for _ in range(2))
        for step in range(1, steps + 1 if len(rows) else 1):
            margins, sums = machine.margins(texts, rows, n)
            error = sigmoid(margins) - labels
            machine.bias -= rate * error.mean()
            wrong = error[texts]
            pull = wrong[:, None] * (sums[texts] - machine.factors[rows])
            slope = np.stack([np.bincount(rows, x, len(chosen)) for x in (wrong, *pull.T)], 1) / n
            slope += penalty * np.column_stack([machine.weights, machine.factors])
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
            machine.weights = machine.weights - move[:, 0]
            machine.factors = machine.factors - move[:, 1:]
        return machine


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def learn(texts: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
          max_labels: int = 20_000, max_cells: int = 2000) -> FactorizationMachine:
    """Learn from a bounded sample of labelled texts.

    At most ``max_labels`` rows of ``labels`` (0 or 1 for an id) are used, chosen
    by a hash of the id. The machine gets the ``max_cells`` cells that tell the
    two labels apart best. Rows whose id, text or label is null teach nothing;
    without texts of both labels every text gets the same score.
    """
    chosen = (labels.select(F.col(id).alias("_id"), (F.col(label) > 0).alias("_toxic")).dropna()
              .orderBy(F.xxhash64("_id"), "_id", "_toxic").limit(max_labels))
    sample = (texts.select(F.col(id).alias("_id"), F.lower(text).alias("text")).dropna()
              .join(F.broadcast(chosen), "_id").select("text", F.col("_toxic").alias("toxic")))
    n_toxic, n_other = (max(1, chosen.where(F.col("_toxic") == x).count()) for x in (True, False))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 1 << CELL_BITS), np.int64)
        for toxic, piece in labelled_pieces(batches):
            numbers, cells = distinct_pairs(*term_cells(piece))
            for k in (0, 1):
                found[k] += np.bincount(cells[toxic[numbers] == k], minlength=1 << CELL_BITS)
        cells = np.flatnonzero(found.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cells, *found[:, cells])], ["cell", "n_other", "n_toxic"])

    share = (F.col("n_toxic") + F.col("n_other")) / (n_toxic + n_other)
    gap = F.abs(F.col("n_toxic") / n_toxic - F.col("n_other") / n_other) / F.sqrt(share * (1 - share) + 1e-4)
    best = (sample.mapInArrow(count, "cell long, n_other long, n_toxic long").groupBy("cell")
            .agg(F.sum("n_other").alias("n_other"), F.sum("n_toxic").alias("n_toxic"))
            .orderBy(gap.desc(), "cell").limit(max_cells).collect())
    known = np.zeros(1 << CELL_BITS, bool)
    known[[r["cell"] for r in best]] = True

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for toxic, piece in labelled_pieces(batches):
            numbers, cells = term_cells(piece)
            numbers, cells = distinct_pairs(numbers[known[cells]], cells[known[cells]])
            cut = np.searchsorted(numbers, np.arange(len(piece) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(toxic), pa.ListArray.from_arrays(pa.array(cut), pa.array(cells))], ["toxic", "cells"])

    rows = sample.mapInArrow(keep, "toxic boolean, cells array<long>").collect()
    rows.sort()
    return FactorizationMachine.fit(
        np.flatnonzero(known), np.repeat(np.arange(len(rows)), [len(r["cells"]) for r in rows]),
        np.array([c for r in rows for c in r["cells"]], np.int64), np.array([r["toxic"] for r in rows], float))


def labelled_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Labels and texts, a bounded amount of text at a time."""
    for batch in batches:
        start = 0
        for piece in pieces(batch["text"]):
            yield batch["toxic"].slice(start, len(piece)).to_numpy(zero_copy_only=False), piece
            start += len(piece)


def score(text: Column | str, machine: FactorizationMachine) -> Column:
    """How likely a text is toxic, from 0 to 1. A null or empty text has the score of a text without any known term."""

    @F.arrow_udf("double")
    def scores(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(np.concatenate([[], *(machine.scores(piece) for piece in pieces(batch))]), pa.float64())

    return scores(F.lower(F.coalesce(text, F.lit(""))))
