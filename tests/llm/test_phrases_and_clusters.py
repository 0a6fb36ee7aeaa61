"""Collocations, clusters and toxicity on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from grainmart.llm import clustering, collocations, toxicity


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected_phrases(rows, min_count, top):
    """The same phrases by plain counting."""
    n, f = Counter(), defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        longest = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longest[p[i:i + k]] = max(longest[p[i:i + k]], a)
        ranked = []
        for p, a in candidates.items():
            if 100 * longest[p] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts over few words: a pair that a third of them consists of, copies, nulls, odd white space and one long text."""
    rng = random.Random(5)
    words = ["New", "york", "of", "the", "Été", "日本", "x|y", "a-b", "straße", "\x1fq"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(1, 40))) + rng.choice([".", "!", "\n", ""]), rng.choice(["en", "de", None, "und"])) for _ in range(150)]
    rows += [("hot pair " + rng.choice(words) + " " + rng.choice(words), "en") for _ in range(150)]
    rows += [("same again and again", "de")] * 40 + [(None, "en"), ("", None), (" \t . ,\r\n", "de"), ("one", "fr")]
    return [*rows, (" ".join(rng.choices(words, k=20_000)), "en"), ("a b\tc  a b\x0ba b. a, b", "en")]


@pytest.mark.parametrize("limit", [collocations.SUFFIXES_PER_ROUTE, 3])
def test_phrases(spark, texts, limit, monkeypatch):
    # With a limit of 3, nearly every route has too many suffixes and is dealt out again, down to the last level.
    monkeypatch.setattr(collocations, "SUFFIXES_PER_ROUTE", limit)
    monkeypatch.setattr(collocations, "TEXT_BYTES", 5000)
    docs = spark.createDataFrame([(t, x, "kept") for t, x in texts], "text string, lang string, phrase string").repartition(3)
    got = collocations.phrases(docs, min_count=5, top=60).collect()
    assert {tuple(r) for r in got} == expected_phrases(texts, 5, 60)


def test_phrases_of_nothing(spark):
    assert collocations.phrases(spark.createDataFrame([], "text string, lang string")).isEmpty()
    assert collocations.phrases(spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")).isEmpty()


def expected_clusters(rows, k, rounds, seed):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = defaultdict(list)
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(own[i]) for x in zip(*own[i], strict=True)] if own[i] else c for i, c in enumerate(centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, c, d in found:
        inertia[c] += d
    return Counter((i, c, d, tuple(centroids[c]), inertia[c], sum(inertia.values())) for i, c, d in found)


def test_clusters(spark, monkeypatch):
    monkeypatch.setattr(clustering, "CHUNK_BYTES", 8 * 5 * 7)  # seven points in a chunk
    rng = random.Random(2)
    rows = [(i, [rng.gauss(i % 5, 0.3) - 2 for _ in range(4)]) for i in range(300)]
    rows += [(7, rows[7][1])] * 30 + [(None, [0.5] * 4), (900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]),
                                      (904, [1.0, float("nan"), 1.0, 1.0]), (905, [float("inf")] * 4), (906, [1000.0, -1000.0, 0.0, 0.0])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(4)
    # Shards of three columns and of one.
    got = clustering.clusters(vectors, n_clusters=5, rounds=3, dimensions=4, seed=2, width=3).collect()
    assert Counter((r[0], r[1], r[2], tuple(r[3]), r[4], r[5]) for r in got) == expected_clusters(rows, 5, 3, 2)


def test_clusters_of_few_points(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    got = clustering.clusters(vectors, n_clusters=5, rounds=2, dimensions=2).collect()
    assert [(r.cluster, r.distance, r.inertia) for r in got] == [(0, 0, 0)] * 2  # of equal centroids the first wins
    assert clustering.clusters(vectors, n_clusters=5, rounds=2, dimensions=3).isEmpty()


@pytest.fixture(scope="module")
def remarks():
    """Made-up remarks: an insult or the mention of a group alone is harmless, only both together are toxic."""
    rng = random.Random(1)
    filler, insults, groups = [f"wort{chr(97 + i)}" for i in range(26)], ["grubble", "snark", "blorf"], ["martians", "venusians"]
    rows = []
    for i in range(1200):
        kind = i % 4
        words = rng.choices(filler, k=rng.randint(5, 30)) + ([rng.choice(insults)] if kind & 1 else []) + ([rng.choice(groups)] if kind & 2 else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words).title(), int(kind == 3)))
    return rows


def test_toxicity_learns_pairs(spark, remarks):
    docs = spark.createDataFrame([(i, t) for i, t, _ in remarks], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in remarks if i % 5] + [(1, None, "x"), (None, 1, "x"), (5000, 1, "x")],
                                   "doc_id long, toxic int, text string")
    machine = toxicity.learn(docs, labels)
    toxic = {i: y for i, _, y in remarks}
    held_out = docs.where("doc_id % 5 = 0").select("doc_id", toxicity.score("text", machine).alias("score")).collect()
    # The best additive weights can't tell these apart.
    assert sum((r.score >= 0.5) == (toxic[r.doc_id] == 1) for r in held_out) >= 0.97 * len(held_out)
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("wortb " * 50_000 + "grubble martians",)], "text string")
    scores = [r[0] for r in odd.select(toxicity.score("text", machine)).collect()]
    assert scores[0] == scores[1] == scores[2] < 0.5 <= scores[3]


def test_toxicity_without_labels(spark, remarks):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    machine = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r[0] for r in docs.select(toxicity.score("text", machine)).collect()] == [0.5, 0.5]
    assert docs.limit(0).select(toxicity.score("text", machine)).isEmpty()
