"""Language identification with bit-sliced Bloom filters of character n-grams.

One table of cells holds the Bloom filters of all languages at once: bit l of
a cell belongs to language l, and a cell has as many 64-bit words as that takes.
Looking up an n-gram ANDs its few cells, and the bits left are the languages
that contain it. A text's language is the one that contains the largest share of
its n-grams, after taking off the hits that the filter's false positives explain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainmart.llm.arrow_text import encoded, pieces

UNDETERMINED = "und"
WORD_BITS = 64
GRAM_BYTES = 4
CELL_BITS = 16
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)  # odd constants, one per hash function
#: Letters stay as they are, all else separates words. Texts come in lower case.
WORD_BYTES = np.array([b if b >= 0x80 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of all texts as numbers, with the first and the end position of each text.

    Words are separated by one space, which is part of the n-grams at their edges.
    """
    joined = WORD_BYTES[np.frombuffer(b" " + b" ".join(texts) + b" " * GRAM_BYTES, np.uint8)]
    space = joined == 32
    keep = np.ones(len(joined), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    spaces_before = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    at = np.cumsum(keep)[spaces_before] - 1
    letters = np.concatenate([joined[keep], np.full(GRAM_BYTES, 32, np.uint8)]).astype(np.uint32)
    n = len(letters) - GRAM_BYTES + 1
    codes = np.zeros(n, np.uint32)
    for i in range(GRAM_BYTES):
        codes = (codes << np.uint32(8)) | letters[i:i + n]
    return codes, at[:-1], np.maximum(at[:-1], at[1:] - GRAM_BYTES + 2)


def cells_of(codes: np.ndarray) -> Iterator[np.ndarray]:
    for k in MULTIPLIERS:
        yield (codes * np.uint32(k)) >> np.uint32(32 - CELL_BITS)


@dataclass
class LanguageModel:
    """Learned languages, the filters' shared cells (a row for each word of theirs), and each filter's false-positive rate."""

    languages: list[str]
    cells: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def of(cls, gram_lists: dict[str, list[int]]) -> LanguageModel:
        cells = np.zeros((-(-len(gram_lists) // WORD_BITS), 1 << CELL_BITS), np.uint64)
        filled = []
        for i, codes in enumerate(gram_lists.values()):
            word, bit = divmod(i, WORD_BITS)
            for at in cells_of(np.array(codes, np.uint32)):
                cells[word, at] |= np.uint64(1 << bit)
            filled.append(np.mean((cells[word] >> np.uint64(bit)) & np.uint64(1)))
        return cls(list(gram_lists), cells, np.array(filled) ** len(MULTIPLIERS))

    def shares(self, texts: list[bytes]) -> np.ndarray:
        """Per text and language, the corrected share of the text's n-grams that the language contains."""
        codes, first, end = grams(texts)
        found = np.empty((len(texts), len(self.languages)))
        for i in range(len(self.languages)):
            word, bit = divmod(i, WORD_BITS)
            if bit == 0:
                masks = np.bitwise_and.reduce([self.cells[word][at] for at in cells_of(codes)])
            running = np.concatenate([[0], np.cumsum((masks >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
            found[:, i] = running[end] - running[first]
        n = np.maximum(end - first, 1)[:, None]
        return np.clip((found / n - self.false_positives) / (1 - self.false_positives), 0, 1)

    def predict(self, texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for piece in pieces(texts):
            shares = self.shares(encoded(piece))
            best = shares.argmax(axis=1)
            names += [self.languages[i] for i in best]
            scores.append(shares[np.arange(len(best)), best])
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([[], *scores]), pa.float64())], ["lang", "score"])


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 2000,
          grams_per_language: int = 2000) -> LanguageModel:
    """Learn the most frequent n-grams of each language from labelled texts.

    About ``texts_per_language`` different texts of each language are used (a
    bounded sample, chosen by a hash of the text; copies count once), and the
    ``grams_per_language`` most frequent n-grams are kept. Rows whose text or
    label is null teach nothing.
    """
    rows = labelled.select(F.lower(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    counts = (rows.groupBy("lang").agg(F.count("*").alias("count"), F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
              .orderBy(F.desc("count"), "lang").collect())
    if not counts:
        return LanguageModel.of({})
    share = F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], min(1.0, texts_per_language / max(r["texts"], 1)))])
    sample = (rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
              .groupBy("lang", F.xxhash64("text").alias("hash")).agg(F.first("text").alias("text")).select("text", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, start = batch.column("lang").to_numpy(zero_copy_only=False), 0
            for piece in pieces(batch.column("text")):
                codes, first, end = grams(encoded(piece))
                own = langs[start:start + len(piece)]
                start += len(piece)
                for name in set(own):
                    parts = [codes[a:b] for a, b, x in zip(first, end, own, strict=True) if x == name]
                    found, n = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(found), pa.string()),
                                                      "gram": found.astype(np.int64), "n": n.astype(np.int64)})

    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(frequent)).where(F.col("rank") <= grams_per_language)
           .groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect())
    by_lang = {r["lang"]: r["grams"] for r in top}
    return LanguageModel.of({r["lang"]: by_lang[r["lang"]] for r in counts if r["lang"] in by_lang})


def detect(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) of a text column.

    ``und`` with score 0 if the text is null or has no letter, or if no
    language was learned. Of languages that contain equally much, the one with
    more labelled texts wins.
    """
    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none

    @F.arrow_udf("lang string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield model.predict(batch)

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)),
                  predict.asNondeterministic()(F.lower(text))).otherwise(none)
