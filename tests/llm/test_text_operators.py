"""Text operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from grainmart.llm import decontamination, language_id, line_dedup, line_quality, mixing, simhash, substring_dedup
from grainmart.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, extra string"


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts over few words, so that passages repeat; copies, near copies, odd and long texts."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["Été", "straße", "x|y", "日本", "A.", "b!!"]
    passage = " ".join(rng.choices(words, k=30))
    rows = {}
    for i in range(60):
        lines = [" ".join(rng.choices(words, k=rng.randint(1, 25))) + "." for _ in range(rng.randint(1, 6))]
        if i % 4 == 0:
            lines.insert(1, passage)
        rows[i] = "\n".join(lines)
    for i in range(60, 75):
        rows[i] = rows[i - 60] if i % 2 else rows[i - 60] + " tail"
    rows |= {75: None, 76: "", 77: " \n\t ", 78: "one", 79: "   \x1f", 80: " ".join(["again"] * 3000), 81: " ".join(rng.choices(words, k=20000))}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s", "kept") for i, t in texts.items()]
    return spark.createDataFrame([*rows, (3, texts[3], "en", "s", "kept")], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_substring_dedup(docs, texts, no_docs):
    first = {}
    for i, t in sorted(texts.items()):
        w = spaced(t)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    got = substring_dedup.remove_repeats(docs).select("doc_id", "extra", "cleaned.*").collect()
    assert len(got) == len(texts) + 1
    for r in got:
        w = spaced(texts[r.doc_id])
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k:k + 13])] < r.doc_id:
                gone[k:k + 13] = [True] * 13
        assert (r.n_words, r.n_removed, r.extra) == (len(w), sum(gone), "kept")
        assert r.text == " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        spans = [k for s in r.removed for k in range(s.start, s.end)]
        assert spans == [k for k, g in enumerate(gone) if g]
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_small_buckets_find_the_same_windows(docs, monkeypatch):
    """Many buckets, filled in two shuffles from many small batches, as in a very large corpus."""
    found = lambda **sizes: {r.id: sorted(r.hashes[k:k + 8] for k in range(0, len(r.hashes), 8))
                             for r in substring_dedup.repeated_windows(docs, 13, "doc_id", "text", **sizes).collect()}
    at_once = found()
    monkeypatch.setattr(substring_dedup, "FLUSH_WINDOWS", 100)
    assert at_once and found(windows_per_bucket=300, buckets_at_once=7) == at_once


@pytest.mark.parametrize("words_at_once", [decontamination.TEST_WORDS_AT_ONCE, 60])
def test_decontamination(spark, docs, texts, no_docs, words_at_once):
    """The same matches, whether all phrases are searched at once or in many parts."""
    items = [(1, " ".join(spaced(texts[4])[5:40])), (1, "w1 w2"), (2, "ÉTÉ"), (3, None), (4, ""), (None, "w3 w4 w5"), (10, texts[81][:400])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    phrases = {}
    for item, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 12)) if w else []:
            phrases.setdefault(tuple(w[k:k + 13]), set()).add(item)
    found = decontamination.contamination(docs, benchmark, words_at_once=words_at_once)
    for r in found.select("doc_id", "text", "found.*").collect():
        w = words(r.text)
        hit, names = [0] * len(w), set()
        for n in {len(p) for p in phrases}:
            for k in range(len(w) - n + 1):
                if owners := phrases.get(tuple(w[k:k + n])):
                    hit[k:k + n] = [1] * n
                    names |= owners
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), sum(hit), sorted(str(x) for x in names if x is not None))
        inside = " ".join((r.text or "").encode()[s.start:s.end].decode() for s in r.spans)
        assert words(inside) == [x for x, h in zip(w, hit, strict=True) if h]
        assert [k for s in r.spans for k in range(s.first_word, s.end_word)] == [k for k, h in enumerate(hit) if h]
        assert all(a.end_word < b.first_word for a, b in zip(r.spans, r.spans[1:]))
    nothing = decontamination.contamination(docs, benchmark.where("false"))
    assert nothing.where(decontamination.is_contaminated(F.col("found"))).count() == 0
    assert decontamination.contamination(no_docs, benchmark).count() == 0


def simhash_of(text):
    w = spaced(lower(text))
    shingles = [" ".join(w[k:k + 3]) for k in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(prints, radius=3):
    """Smallest id that a chain of links reaches, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_simhash_groups(docs, texts, no_docs):
    prints = {i: simhash_of(t) for i, t in texts.items()}
    labels = components_of(prints)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(texts) + 1 and len(set(labels.values())) < len(labels)
    for r in got:
        assert (r.fingerprint % (1 << 64), r.component_id) == (prints[r.id], labels[r.id])
    assert simhash.near_duplicates(no_docs).count() == 0


def test_near_links_of_chains_and_dense_groups(spark, monkeypatch):
    rng = random.Random(5)
    values, centre = {0, (1 << 64) - 1}, rng.getrandbits(64)
    for _ in range(150):  # a dense cloud, and chains that leave it step by step
        values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    for _ in range(5):
        x = rng.getrandbits(64)
        for _ in range(15):
            x ^= sum(1 << b for b in rng.sample(range(64), rng.randint(2, 4)))
            values.add(x)
    labels = components_of({v: v for v in values})
    monkeypatch.setattr(simhash, "TREE_SIZE", 16)  # so that groups are split into several trees
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    df = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    found = connected_components(simhash.near_links(df)).collect()
    groups, expected = {}, {}
    for r in found:
        groups.setdefault(r.component, set()).add(r.node % (1 << 64))
    for v, root in labels.items():
        expected.setdefault(root, set()).add(v)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_connected_components(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    links = [*zip(path, path[1:]), *((1000, 1000 + i) for i in range(1, 50)), (5000, 5001), (5001, 5000), (7, 7), (9000, 9000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(200)} | {1000 + i: 1000 for i in range(50)} | {5000: 5000, 5001: 5000}


def test_quality_figures(docs, texts, no_docs):
    for r in line_quality.quality(docs).collect():
        text = texts[r.doc_id] or ""
        w = spaced(text)
        lines = [x for x in text.split("\n") if spaced(x)]
        runs = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        repeated = [False] * len(w)
        for k in range(len(w) - 7):
            if runs[tuple(w[k:k + 8])] > 1:
                repeated[k:k + 8] = [True] * 8
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), sum(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * sum(repeated) > 30 * len(w))
        assert not (r.kept and r.base_failed)
    assert line_quality.quality(no_docs).count() == 0


def test_line_rules(spark):
    # Made-up lines of each kind.
    good = ["The river was low that year, and the mill stood still.", "« C'est vrai ? »", "He said: “Come in!”", "Nach oben führte nur ein Weg.", "El siguiente día llovió."]
    bad = ["Home", "News | Sport | Weather | More.", "All rights reserved.", "### buy *** now $$$ here &&& ok.", "no end to this line"]
    df = spark.createDataFrame([(x,) for x in good + bad], "line string")
    assert {r.line for r in df.where(line_quality.line_passes(F.col("line"))).collect()} == set(good)
    body = "\n".join(good * 4)
    rows = [(1, body), (2, "\n".join([*good * 3, "Home"])), (3, "\n".join([good[0], *[b + " " + b for b in bad[3:5]] * 5]))]
    judged = {r.doc_id: r for r in line_quality.quality(spark.createDataFrame(rows, "doc_id long, text string"), max_repeated=1.0).collect()}
    assert judged[1].kept and judged[1].lost == 0 and judged[1].clean_text == body
    assert judged[2].kept and judged[2].clean_text == "\n".join(good * 3)
    assert not judged[3].kept and judged[3].lost > 0.5


def test_columns_with_names_of_results_are_replaced(spark):
    text = " ".join(f"word{i}" for i in range(30)) + "."
    docs = spark.createDataFrame([(1, text, "x", "y", "z", 5)], "doc_id long, text string, lost string, kept string, probability string, tokens long")
    judged = line_quality.quality(docs)
    assert judged.columns.count("lost") == 1 and judged.select("lost", "kept", "probability").first() == (0.0, True, "z")
    mixed = mixing.mix(docs.withColumn("sampled", F.lit("x")), {"lost": 1.0})
    assert mixed.columns.count("probability") == 1 and mixed.select("probability", "sampled", "lost").first() == (1.0, True, "x")


def test_line_dedup(spark, docs, texts, no_docs):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        filled = [k for k, x in enumerate(lines) if x.strip(" \t\r\x0b\f")]
        cut = set()
        for k in range(len(filled) - 2):
            window = tuple(lines[j].strip(" \t\r\x0b\f") for j in filled[k:k + 3])
            cut |= set(filled[k:k + 3]) if window in seen else set()
            seen.add(window)
        expected[i] = None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in cut)
    got = line_dedup.remove_repeated_lines(docs).collect()
    assert len(got) == len(texts) + 1 and {(r.doc_id, r.text) for r in got} == set(expected.items())
    assert sum(r.n_lines_removed for r in got) > 0
    assert line_dedup.remove_repeated_lines(no_docs).count() == 0
    # Without an id a row comes first, and so keeps its lines.
    rows = [(None, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\n\nb\nc\nd")]
    left = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in left} == {None: "a\nb\nc", 1: "", 2: "\nd"}


def test_a_passage_that_all_documents_share_is_split(spark):
    """Spark must be able to deal one very frequent passage out to several tasks."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k) for k in settings}
    docs = spark.range(20000).selectExpr("id doc_id", "concat_ws('\n', 'a', 'b', 'c', id, id + 1, id * 7) text").repartition(8)
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        left = line_dedup.remove_repeated_lines(docs)
        assert len([r for r in left.collect() if r.n_lines_removed == 3]) == 19999
        assert "skew=true" in left._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_mixing_meets_all_marginals(spark, no_docs):
    rng = random.Random(2)
    rows = [(i, rng.choice(["hot"] * 6 + ["a", "b", None]), rng.choice(["en"] * 4 + ["fr", "de"]), rng.choice(["x", "x", "y"]), rng.randint(0, 90))
            for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, tokens long")
    targets = {"source": {"hot": 0.25, "a": 0.25, "b": 0.25, None: 0.25}, "lang": {"en": 0.5, "fr": 0.3, "de": 0.2}, "topic": 1.0}
    mixed = mixing.mix(docs, targets).collect()
    assert len(mixed) == len(rows) and max(r.probability for r in mixed) == 1.0
    weight = sum(r.probability * r.tokens for r in mixed)
    actual = sum(r.tokens for r in mixed)
    wanted = targets | {"topic": {t: sum(r.tokens for r in mixed if r.topic == t) / actual for t in "xy"}}
    for column, shares in wanted.items():
        for value, share in shares.items():
            got = sum(r.probability * r.tokens for r in mixed if r[column] == value) / weight
            assert got == pytest.approx(share, abs=0.002), (column, value)
            drawn = sum(r.tokens for r in mixed if r[column] == value and r.sampled) / sum(r.tokens for r in mixed if r.sampled)
            assert drawn == pytest.approx(share, abs=0.05)
    assert not any(r.sampled for r in mixed if not r.tokens)
    only_a = mixing.mix(docs, {"source": {"a": 1.0}}).where("sampled").select("source").distinct().collect()
    assert [r.source for r in only_a] == ["a"]
    none = mixing.mix(no_docs.withColumns({"tokens": F.lit(1), "topic": F.lit("x")}), targets)
    assert none.count() == 0


def test_mixing_is_the_same_without_a_broadcast(spark, monkeypatch):
    docs = spark.range(200).selectExpr("id AS doc_id", "if(id % 3 = 0, null, concat('s', id % 5)) AS source", "id % 7 AS tokens")
    small = mixing.mix(docs, {"source": 0.5}, budget=0.5)
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", 0)
    large = mixing.mix(docs, {"source": 0.5}, budget=0.5)
    assert sorted(r.doc_id for r in small.where("sampled").collect()) == sorted(r.doc_id for r in large.where("sampled").collect())
    assert small.count() == large.count() == 200


def test_mixing_with_a_tiny_source_keeps_its_budget(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["hot"] * 6 + ["a", "b"]), rng.choice(["en"] * 4 + ["fr"]), rng.randint(1, 900)) for i in range(4000)]
    rows += [(4000, "tiny", "en", 1), (4001, "small", "is", 20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens long")
    mixed = mixing.mix(docs, {"source": 0.7, "lang": 0.7}, budget=0.5).collect()
    total = sum(r.tokens for r in mixed)
    assert sum(r.probability * r.tokens for r in mixed) == pytest.approx(0.5 * total, rel=0.001)
    assert sum(r.tokens for r in mixed if r.sampled) == pytest.approx(0.5 * total, rel=0.05)
    assert all(r.sampled and r.probability == pytest.approx(1) for r in mixed if r.source in ("tiny", "small"))
    for column, one, other in (("source", "hot", "a"), ("source", "a", "b"), ("lang", "en", "fr")):
        has, got = ([sum(r.tokens * (r.probability if p else 1) for r in mixed if r[column] == v) for v in (one, other)] for p in (0, 1))
        assert got[0] / got[1] == pytest.approx((has[0] / has[1]) ** 0.7, rel=0.01), (column, one, other)
    everything = mixing.mix(docs, {"source": 0.7, "lang": 0.7}, budget=1).collect()
    assert all(r.sampled for r in everything)
    assert mixing.mix(docs.where("false"), {"source": 0.7}, budget=0.5).count() == 0


def test_topics_and_tokens(spark):
    rows = [("The API key and the server.", 6, "computing"), ("price PRICE law", 3, "law"), (None, 0, "other"), ("", 0, "other"), ("--- ...", 0, "other")]
    df = spark.createDataFrame([(t,) for t, _, _ in rows], "text string").select("text", mixing.tokens_and_topic(F.col("text")).alias("f"))
    assert {(r.text, r.f.tokens, r.f.topic) for r in df.collect()} == set(rows)


def test_languages(spark, no_docs):
    # Made-up sentences from typical words of each language.
    words = {"en": "the river and house with which they would through water", "de": "der fluss und das haus mit welchem sie würden durch",
             "fr": "la rivière et les maisons avec lesquelles elles étaient dans", "ja": "川 と 家 の 水 が 流れる そして 静か です"}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=rng.randint(5, 40))).title(), lang) for i, lang in enumerate(list(words) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(docs.where("doc_id % 4 <> 2 or lang = 'fr'").where("doc_id < 200"))
    found = docs.where("doc_id >= 200").select("lang", language_id.detect(F.col("text"), model).alias("f")).collect()
    known = set(model.languages)
    assert known >= {"en", "de", "fr"} and all(r.f.lang == r.lang and 0 < r.f.score <= 1 for r in found if r.lang in known)
    odd = spark.createDataFrame([(x,) for x in (None, "", "123 !?", " \n")], "text string")
    assert {tuple(r[0]) for r in odd.select(language_id.detect(F.col("text"), model)).collect()} == {("und", 0.0)}
    nothing = language_id.learn(no_docs)
    assert docs.select(language_id.detect(F.col("text"), nothing).alias("f")).where("f.lang <> 'und'").count() == 0


def test_a_language_of_copies_is_learned(spark):
    # Made-up words; nearly all German rows are copies of one text.
    rng = random.Random(8)
    rows = [(" ".join(rng.choices("the river and house with which they would".split(), k=12)), "en") for _ in range(300)]
    rows += [("der fluss und das haus mit welchem sie würden durch", "de")] * 3000
    docs = spark.createDataFrame(rows, "text string, lang string")
    for texts in (5, 20, 100):
        model = language_id.learn(docs, texts_per_language=texts)
        assert set(model.languages) == {"en", "de"}


def test_more_languages_than_bits_of_a_word(spark):
    # Made-up languages, each with words of its own; the last ones have the fewest texts.
    rng = random.Random(6)
    words = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for i in range(130)}
    rows = [(" ".join(rng.choices(own, k=20)), lang) for i, (lang, own) in enumerate(words.items()) for _ in range(6 - i // 30)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.learn(docs)
    assert set(model.languages) == set(words)
    found = docs.select("lang", language_id.detect(F.col("text"), model).alias("f")).collect()
    assert len(found) == len(rows) and all(r.f.lang == r.lang and r.f.score > 0.5 for r in found)


def test_held_out_accuracy_and_digest(spark):
    import os
    from grainmart.llm import queries
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: r.lang for r in queries.table(spark, folder, "documents").select("doc_id", "lang").collect()}
    held = [r for r in queries.document_languages(spark, folder).collect() if r.held_out]
    assert sum(r.lang_pred == labels[r.doc_id] for r in held) >= 0.98 * len(held) > 0
    empty = hashlib.sha256(b"").hexdigest()
    clean = queries.contaminated_documents(spark, folder).where("n_items = 0").select("items_sha256").distinct().collect()
    assert [r.items_sha256 for r in clean] == [empty]
