"""Operators that compare texts or vectors with each other, against brute force over small tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordersight.llm import components, decontamination, fingerprints, jobs, language_id, language_model, mixing, nearest, repeated_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, source string, score string, n_words string"


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Invented texts with shared passages, copies, near copies and odd rows."""
    r = random.Random(5)
    prose = lambda n: " ".join(r.choice(["alpha", "beta", "Gamma", "délta", "of", "the", "x1", "omega", "pi,"]) + r.choice(["", "", "s", "ed"]) for _ in range(n))
    passage = prose(120)
    found = [prose(r.randint(1, 400)) for _ in range(40)]
    found += [f"{prose(30)} {passage} {prose(r.randint(0, 60))}" for _ in range(12)]
    found += [found[3]] * 5 + [found[7].replace("of", "or", 1), found[7] + " more", "ab" * 900, "ab" * 901, None, None, "", " ", "—", prose(6000)]
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, "kept", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _repeated(texts, length):
    starts = Counter(b[i : i + length] for b in texts for i in range(len(b) - length + 1))
    for b in texts:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if starts[b[i : i + length]] > 1:
                gone[i : i + length] = True
        yield bytes(np.frombuffer(b, np.uint8)[~gone]), int(gone.sum()), int(np.diff(np.concatenate(([0], gone.astype(int)))).clip(0).sum())


@pytest.mark.parametrize("length", [64, 400])
def test_repeated_passages(documents, texts, nothing, length):
    rows = {r.doc_id: r for r in repeated_text.remove_repeated(documents, length).collect()}
    raw = [(t or "").encode() for t in texts]
    for i, expected in enumerate(_repeated(raw, length)):
        assert (bytes(rows[i].kept), rows[i].n_removed, rows[i].n_spans) == expected
    assert repeated_text.remove_repeated(nothing, length).count() == 0


def test_repeated_passages_in_segments_of_long_texts(spark, monkeypatch):
    r = random.Random(1)
    unique = lambda n: "".join(r.choice("abcdefghij ") for _ in range(n))
    shared = unique(900)
    texts = [unique(5000) + shared + unique(3000), shared + unique(100)]
    monkeypatch.setattr(repeated_text, "SEGMENT", 700)
    ranges = list(repeated_text._first_ranges(400)(_one_batch(i, t) for i, t in enumerate(texts)))
    whole = sorted({(k, p) for b in ranges for k, lo, hi in zip(*(b.column(c).to_pylist() for c in ("text_key", "low", "high")), strict=True) for p in range(lo, hi + 1)})
    assert whole == [(i, p) for i, t in enumerate(texts) for p in range(len(t) - 399)]


def _one_batch(key, text):
    import pyarrow as pa

    return pa.RecordBatch.from_pydict({"text_key": [key], "text": [text]})


def test_few_texts_without_repeats_move(spark):
    texts = spark.range(20_000).select(F.xxhash64("id").alias("text_key"), (F.col("id") % 10 == 0).alias("wanted"))
    marked = repeated_text._marked(texts, texts.filter("wanted")).groupBy("wanted").agg(F.count("*").alias("n"), F.count_if("marked").alias("marked"))
    found = {r.wanted: (r.n, r.marked) for r in marked.collect()}
    assert found[True] == (2000, 2000)
    assert found[False][0] == 18_000 and found[False][1] < 20


def test_moved_texts_are_compressed(spark):
    texts = ["", None, "ä" * 3000, "the cat and the dog " * 100]
    packed = spark.createDataFrame([(t,) for t in texts], "text string").select(repeated_text._packed("text").alias("p")).toArrow()["p"]
    assert [repeated_text._unpacked(p).tobytes().decode() for p in packed] == ["", "", *texts[2:]]
    assert all(len(p.as_py()) < 100 for p in packed)


def test_same_row_twice_is_a_copy(spark):
    rows = spark.createDataFrame([(1, "q" * 10 + "w" * 500)] * 2 + [(2, "short")], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.n_removed) for r in repeated_text.remove_repeated(rows).collect()) == [(1, 510), (1, 510), (2, 0)]


def _fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values, linked):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if linked(values[i], values[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates(documents, texts, nothing):
    rows = sorted(fingerprints.near_duplicates(documents).collect(), key=lambda r: r.doc_id)
    expected = [_fingerprint(t) for t in texts]
    assert [r.fingerprint % 2**64 for r in rows] == expected
    assert [r.component_id for r in rows] == _groups(expected, lambda a, b: (a ^ b).bit_count() <= 4)
    kept = fingerprints.keep_one_each(documents.unionAll(documents.limit(20)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows}) and kept.columns == documents.columns
    assert fingerprints.near_duplicates(nothing).count() == 0


def test_rows_without_an_id_of_their_own_are_kept(spark):
    """Invented texts: different ones share an id or have none."""
    r = random.Random(8)
    texts = [" ".join(str(r.randrange(10**6)) for _ in range(60)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (None, texts[4]), (7, texts[5])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = fingerprints.keep_one_each(table).collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted(zip(texts, [0, 0, 7, 7, 8, 7], strict=True))
    leaked = spark.createDataFrame([(1, texts[0]), (2, texts[2])], "item_id bigint, text string")
    clean = decontamination.without_contaminated(table, leaked).collect()
    assert sorted(r.text for r in clean) == sorted(t for _, t in rows if t not in (texts[0], texts[2]))


def test_tiles_lose_no_link(spark):
    r = random.Random(3)
    seeds = [r.getrandbits(64) for _ in range(30)]
    values = sorted({s ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 5))) for s in seeds for _ in range(20)})
    table = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint bigint")
    roots = {r.node: r.root for r in components.connected_components(fingerprints.near_links(table, 4, tile=16)).collect()}
    signed = [r.fingerprint for r in table.collect()]
    group = _groups(values, lambda a, b: (a ^ b).bit_count() <= 4)
    pairs = {(g, roots.get(s, s)) for g, s in zip(group, signed, strict=True)}
    assert len(pairs) == len({g for g, _ in pairs}) == len({c for _, c in pairs})


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a bigint, b bigint")
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_benchmark_windows(spark, documents, texts, nothing):
    lines = [" ".join(_words(texts[41])[35:60]), "the", " ".join(_words(texts[2])[:7]), "", None, "never seen anywhere at all", " ".join(_words(texts[41])[35:60])]
    benchmark = spark.createDataFrame(list(enumerate(lines)), "item_id bigint, text string")
    windows = defaultdict(set)
    for i, line in enumerate(lines):
        words = _words(line)
        size = min(10, len(words))
        for j in range(len(words) - size + 1) if size else ():
            windows[tuple(words[j : j + size])].add(str(i))
    rows = {r.doc_id: r for r in decontamination.contamination(documents, benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, items = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                if found := windows.get(tuple(words[j : j + size])):
                    hit.update(range(j, j + size))
                    items |= found
        assert (rows[i].n_words, rows[i].n_hit, rows[i].item_ids) == (len(words), len(hit), sorted(items))
    clean = decontamination.without_contaminated(documents, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, r in rows.items() if not r.n_hit} and clean.columns == documents.columns
    assert decontamination.contamination(nothing, benchmark).count() == 0
    assert decontamination.contamination(documents, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_windows_that_cannot_occur_make_no_candidates(spark):
    """The documents share the first words of an item whose end stands nowhere."""
    documents = spark.createDataFrame([(i, f"a b c d e f g h i {i}") for i in range(50)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, "a b c d e f g h i nowhere"), (2, "b c d e f g h i 7")], "item_id bigint, text string")
    found = decontamination.contamination(documents, benchmark).filter("n_hit > 0").collect()
    assert [(r.doc_id, r.n_hit, r.item_ids) for r in found] == [(7, 9, ["2"])]


def test_invalid_bytes(spark):
    """Made-up corrupted text: a byte that no UTF-8 text has."""
    table = spark.sql("SELECT id AS doc_id, CAST(concat(CAST('the cat ' AS BINARY), X'FF', CAST(' and the dog' AS BINARY)) AS STRING) AS text, 'en' AS lang FROM range(3)")
    model = language_id.train(table)
    assert {r.l.lang_pred for r in table.select(language_id.predict("text", model).alias("l")).collect()} == {"en"}
    assert table.filter(language_id.has_letters("text")).count() == 3
    found = decontamination.contamination(table, table.select(F.col("doc_id").alias("item_id"), "text"))
    assert {(r.n_words, r.n_hit, len(r.item_ids)) for r in found.collect()} == {(6, 6, 3)}


def test_text_likelihood(documents, texts, nothing):
    model = language_model.train(documents.filter("doc_id % 3 != 0"))
    tokens = [[*re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    size = counts.total() + len(counts) + 1
    rows = language_model.score(documents, model).collect()
    assert len(rows) == len(texts) and set(rows[0].asDict()) == {"doc_id", "source", "n_words", *language_model.MEASURES}
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / size) for w in own))
    fused = language_model.score(documents, model, F.col("doc_id") % 3 != 0).collect()
    assert {r.doc_id: r.score for r in fused} == pytest.approx({r.doc_id: r.score for r in rows})
    assert language_model.score(nothing, model).count() == 0
    untrained = language_model.score(documents, language_model.train(nothing)).collect()
    assert all(r.score == r.base_score == 0 and r.n_known == 0 for r in untrained)


def _probability(counts, before, word, divisor):
    """Of ``word`` after ``before``, by the definition."""
    if not before:
        return (counts[word,] + 1) / divisor
    prior = language_model.PRIOR
    return (counts[*before, word] + prior * _probability(counts, before[1:], word, divisor)) / (counts[before] + prior)


def test_automaton_probabilities_sum_to_one(spark):
    lines = ["a b a b a c b a", "b a c a b"] * 20 + ["once only c"]
    model = language_model.train(spark.createDataFrame([(t,) for t in lines], "text string"))
    texts = [(*t.split(), None) for t in lines]
    counts = Counter(t[i : i + n] for t in texts for n in (1, 2, 3) for i in range(len(t) - n + 1))
    words = {w for t in texts for w in t}
    for before in ((), ("a",), ("b",), ("a", "b"), ("b", "a"), ("once", "only"), ("a", "new"), ("new",)):
        assert sum(_probability(counts, before, w, model.divisor) for w in [*words, "unseen"]) == pytest.approx(1)
    asked = ["a", "b a", "a b c", "b a b a new a", "once only c", "only c", ""]
    for r in language_model.score(spark.createDataFrame([(t, t) for t in asked], "asked string, text string"), model).collect():
        own = (*r.asked.split(), None)
        assert r.score == pytest.approx(sum(math.log10(_probability(counts, own[max(0, i - 2) : i], w, model.divisor)) for i, w in enumerate(own)))


def test_rare_ngrams_of_a_large_corpus_count(spark, monkeypatch):
    """Two words that meet three times among 600,000 tokens predict each other."""
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 100_000)
    filler = spark.range(3000).select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(200)), lambda i: F.concat(F.lit("w"), F.pmod(F.hash("id", i), F.lit(5000)))), " ").alias("text"))
    rare = spark.createDataFrame([("rare pair",)] * 3 + [("pair",), ("rare",)], "text string")
    model = language_model.train(filler.unionAll(rare))
    row = language_model.score(spark.createDataFrame([("rare pair",)], "text string"), model).first()
    assert model.shards > 1 and row.score > row.base_score + 4


def test_longer_contexts_predict_better(spark, data_root):
    held_out = jobs.text_likelihood(spark, f"{data_root}/sf0.01").filter("held_out")
    model, base = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > base


def test_nearest_vectors_are_found(spark, data_root):
    rows = jobs.nearest_vectors(spark, f"{data_root}/sf0.1").toPandas()
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").toPandas()
    vectors, ids = np.vstack(table.embedding).astype(float), table.vec_id.to_numpy()
    found = 0
    for query, near in rows.sort_values("rank").groupby("query_id"):
        own = vectors[ids == query][0]
        scores = vectors @ own
        scores[ids == query] = -np.inf
        found += len(set(ids[np.argsort(-scores)[:20]]) & set(near.vec_id))
        assert np.allclose(near.score, [vectors[ids == v][0] @ own for v in near.vec_id])
    assert len(rows) == 20 * rows.query_id.nunique() and found / len(rows) >= 0.9


def test_crowded_cells_are_dealt_over_ranges(spark):
    rows = spark.range(9000).select(F.lit(0).alias("ordering"), F.col("id").alias("point"), F.when(F.col("id") % 3 == 0, 4000).otherwise(F.col("id")).alias("key"))
    keys = sorted(r.key for r in rows.collect())
    ranges = nearest.Ranges([[keys[i * 300] for i in range(1, 30)]])
    found = rows.select("key", ranges.of_point().alias("range"), ranges.of_query(1).alias("searched")).collect()
    assert max(Counter(r.range for r in found).values()) <= 600
    crowded = {r.range for r in found if r.key == 4000}
    assert len(crowded) > 5 and all(r.range in r.searched for r in found)
    assert all(crowded <= set(r.searched) for r in found if crowded & set(r.searched))


def test_nearest_with_a_tight_cluster(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=(6000, 16))
    vectors[::3] = vectors[0] + 1e-4 * random.normal(size=(2000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    near = nearest.nearest(table, F.col("vec_id") % 50 == 0, k=10).toPandas().groupby("query_id").vec_id.agg(set)
    scores = vectors[near.index] @ vectors.T
    scores[np.arange(len(near)), near.index] = -np.inf
    assert len(near) == 120 and np.mean([len(set(np.argsort(-s)[:10]) & n) / 10 for s, n in zip(scores, near, strict=True)]) >= 0.9


def test_nearest_of_odd_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(60)] + [(100, [3.0, 1.0]), (101, None), (102, [0.0, 0.0]), (103, [float("nan"), 1.0]), (104, [None, 1.0]), (105, [1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = nearest.nearest(table.unionAll(table), F.col("vec_id") % 20 == 0, k=5).toPandas()
    near = {q: list(g.sort_values("rank").vec_id) for q, g in found.groupby("query_id")}
    assert near == {0: [100, 1, 2, 3, 4], 20: [100, 0, 1, 2, 3], 40: [100, 0, 1, 2, 3], 100: [0, 1, 2, 3, 4]}
    assert nearest.nearest(table.limit(0), F.lit(True)).count() == 0
    assert nearest.nearest(table.filter("vec_id = 0"), F.lit(True)).count() == 0


def test_hilbert_neighbours_are_adjacent_cells():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = nearest.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def _mixed(documents, **options):
    found = mixing.mix(documents, **options).toPandas()
    return found, found.groupby(found.source.fillna("none")).n_words.sum()


def test_mix_uses_everything_and_evens_out(documents, texts, nothing):
    found, words = _mixed(documents, max_repeats=100.0)
    assert set(found.doc_id) == set(range(len(texts)))
    longest = max(len(t.split()) for t in texts if t)
    assert words.max() - words.min() <= longest
    assert not found.duplicated(["doc_id", "pass"]).any()
    assert mixing.mix(nothing).count() == 0 and mixing.mixed_documents(nothing).count() == 0


def test_mix_keeps_to_budget_and_repeats(documents):
    natural = documents.groupBy(F.coalesce("source", F.lit("none")).alias("source")).agg(F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n")).toPandas().set_index("source").n
    found, words = _mixed(documents, max_repeats=2.0)
    assert ((words / natural) < 2.01).all()
    found, words = _mixed(documents, budget_words=500.0)
    assert words.sum() <= 500
    again, _ = _mixed(documents.repartition(5).sortWithinPartitions("doc_id"), max_repeats=2.0)
    assert len(again)


def test_every_block_has_the_target_weights(spark):
    sizes = {"web": 12000, "books": 3000, "code": 900}
    rows = [(i, s, "w " * (5 + i % 11)) for s, n in sizes.items() for i in range(n)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(4), max_repeats=3.0, block_words=20_000).toPandas()
    words = found.pivot_table(index="block", columns="source", values="n_words", aggfunc="sum")
    assert len(words) > 5 and list(words.index) == list(range(len(words)))
    assert (abs(words.sum(axis=1) / 20_000 - 1) < 0.15).all()
    target = words.sum() / words.sum().sum()
    assert (abs(words.div(words.sum(axis=1), axis=0) - target) < 0.05).all().all()
    first = found[found.block == 0].sort_values("position").source.tolist()
    assert sum(a != b for a, b in zip(first, first[1:])) > len(first) / 4


def test_mix_tells_rows_without_an_id_apart(spark):
    rows = [(None, "a", f"one two {i}", 5) for i in range(40)] + [(None, "b", "same words here", 5)] * 10 + [(None, None, None, 5)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, text string, mix_pass int").repartition(3)
    found = mixing.mixed_documents(table, max_repeats=2.0)
    assert found.columns == ["doc_id", "source", "text", "mix_pass", "mix_block", "mix_position"]
    uses = Counter((r.source, r.text) for r in found.collect())
    assert uses == {**{("a", f"one two {i}"): 1 for i in range(40)}, ("b", "same words here"): 20, (None, None): 1}


def test_exponent_meets_target_entropy(spark):
    shares = spark.createDataFrame([("a", 0.9), ("b", 0.09), ("c", 0.01)], "source string, share double")
    target = 0.8
    exponent = mixing.find_exponent(shares, max_repeats=1e9, target_entropy=target)
    weights = np.array([0.9, 0.09, 0.01]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(target, abs=1e-6)
    assert mixing.find_exponent(shares, max_repeats=1e9) == 0.0
    assert mixing.find_exponent(shares, max_repeats=1.0) == pytest.approx(1.0)


def test_digests_follow_the_operators(spark, sf_dir):
    row = jobs.repeated_passages(spark, sf_dir).filter("n_removed = 0").orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf_dir}/documents.parquet").filter(F.col("doc_id") == row.doc_id).first().text
    assert row.kept_sha256 == hashlib.sha256(text.encode()).hexdigest()
    clean = jobs.benchmark_contamination(spark, sf_dir).filter("not contaminated").first()
    assert clean.items_sha256 == hashlib.sha256(b"").hexdigest() and clean.n_items == 0


def test_blocks_of_texts_are_packed_tighter_than_by_default():
    r = random.Random(9)
    words = [r.randbytes(r.randint(1, 5)).hex() for _ in range(3000)]
    texts = [" ".join(r.choices(words, weights=range(3000, 0, -1), k=500)) for _ in range(200)]  # made up
    others = pa.array([{"doc_id": i} for i in range(len(texts))])
    batch = pa.RecordBatch.from_arrays([others, pa.array(texts), pa.array([True] * len(texts))], ["others", "text", "learned"])
    (block,) = language_model._gather([batch])
    data, offsets = language_model._read(block["texts"], block["sizes"], 0)
    assert data.tobytes() == "".join(texts).encode() and len(offsets) == len(texts) + 1
    assert len(block["texts"][0].as_py()) < 0.97 * len(pa.compress(data.tobytes(), "zstd", asbytes=True))
