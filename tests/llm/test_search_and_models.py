"""Neighbours, near copies, benchmark leaks and the classifiers on small rows with known answers."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from headway.llm import contamination, neighbours, quality, similar, toxicity
from headway.llm.components import connected_components

DRAW = np.random.default_rng(4)
SYLLABLES = ["ba", "co", "di", "fu", "ge", "ha", "li", "mo", "nu", "ra", "si", "to"]


def prose(n: int) -> list[str]:
    return ["".join(DRAW.choice(SYLLABLES, DRAW.integers(1, 4))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "other", 7) for i, t in enumerate(texts)], "doc_id long, text string, shingle string, n long")


def test_neighbours_are_the_nearest(spark):
    vectors = DRAW.standard_normal((300, 24)).astype(np.float32)
    vectors[50:80] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [1.0]), (904, [None] + [1.0] * 23)]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(data, data["vec_id"] % 10 == 0, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(got) == set(range(0, 300, 10))
    for q, found in got.items():
        scores = (vectors.astype(float) * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        assert found == np.lexsort((np.arange(300), -scores))[:5].tolist()
    assert neighbours.nearest_neighbours(data.limit(0), data["vec_id"] == 0).count() == 0


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(i, i + 1) for i in range(60)], DRAW.integers(0, 80, (60, 2)).tolist()])
def test_components(spark, edges):
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    data = spark.createDataFrame([(int(a), int(b)) for a, b in edges], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(data).collect()}
    assert {n: got.get(n, n) for n in label} == label


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_copies_against_all_pairs(spark, words, percent):
    common, texts = prose(60), [None, "", "  ", "one", "ONE", "one two", "one two"]
    for _ in range(25):
        base = prose(int(DRAW.integers(30, 200))) + common
        texts.append(" ".join(base))
        for _ in range(int(DRAW.integers(0, 5))):
            copy = list(base)
            for at in DRAW.integers(0, len(copy), int(DRAW.integers(0, 8))):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets = [set() for _ in texts]
    for i, text in enumerate(texts):
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    label = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    label[a] = label[b] = min(label[a], label[b])
    got = similar.similar_documents(frame(spark, texts), words, percent).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in got] == [(len(s), c) for s, c in zip(sets, label, strict=True)]


def test_benchmark_items_are_found_also_reworded(spark):
    items = [prose(30) for _ in range(6)]
    reworded = ["instead" if i % 7 == 3 else w for i, w in enumerate(items[1])]
    texts = [" ".join(prose(200)) for _ in range(30)] + [None, ""]
    texts += [" ".join(prose(150) + items[0] + prose(90)), " ".join(prose(40) + reworded + prose(300)), " ".join(items[2][:12] + prose(60))]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, "")], "item_id long, text string")
    found = contamination.find_benchmark_items(frame(spark, texts), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(32, 0), (33, 1)}
    assert contamination.find_benchmark_items(frame(spark, texts), benchmark.limit(0)).count() == 0


def test_an_item_with_half_of_its_words_replaced_is_found(spark):
    item = prose(40)
    changed = [w if i % 2 or i >= 35 else "instead" for i, w in enumerate(item)]
    texts = [" ".join(prose(200)) for _ in range(40)] + [" ".join(prose(20) + changed + prose(60))]
    others = [" ".join(prose(40)) for _ in range(5)]
    benchmark = spark.createDataFrame(list(enumerate([" ".join(item), *others])), "item_id long, text string")
    found = contamination.find_benchmark_items(frame(spark, texts), benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(40, 0)] and found[0]["found_share"] < contamination.REWORDED_SHARE


def test_an_item_of_few_common_words_is_in_no_document(spark):
    texts = [" ".join(["the", *prose(30), "and"]) for _ in range(20)]
    benchmark = spark.createDataFrame([(0, "the"), (1, "The and")], "item_id long, text string")
    assert contamination.find_benchmark_items(frame(spark, texts), benchmark).count() == 0


def test_every_short_item_of_a_large_benchmark_is_found(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    texts = [(r["doc_id"], r["text"].split()) for r in documents.where("text IS NOT NULL").orderBy("doc_id").collect()]
    texts = [(doc_id, words) for doc_id, words in texts if len(words) >= 60]
    draw, items = np.random.default_rng(8), []
    for at in draw.integers(0, len(texts), 1200):
        doc_id, words = texts[at]
        n = int(draw.integers(16, 31))
        start = int(draw.integers(0, len(words) - n))
        items.append((doc_id, " ".join(words[start:start + n])))
    benchmark = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contamination.find_benchmark_items(documents, benchmark).collect()}
    assert not {(doc_id, i) for i, (doc_id, _) in enumerate(items)} - found


def test_a_benchmark_of_several_blocks_is_searched_whole(spark, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 100)
    items = [" ".join(prose(30)) for _ in range(12)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.find_benchmark_items(frame(spark, items), benchmark).collect()
    assert {(i, i) for i in range(12)} == {(r["doc_id"], r["item_id"]) for r in found}


def test_common_words_alone_are_no_benchmark_item(spark):
    common = prose(12)
    item = [*common[:5], "kestrel", "quartz", "viaduct", "lantern", "marzipan", *common[5:]]
    texts = [" ".join(common + prose(20)) for _ in range(40)] + [" ".join(prose(30) + item + prose(30))]
    found = contamination.find_benchmark_items(frame(spark, texts), spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    assert [r["doc_id"] for r in found.collect()] == [40]


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts; the insults are mild and stand for worse ones.
    insults = ["idiot", "moron", "scumbag", "halfwit"]

    def text(toxic: bool) -> str:
        words = prose(60)
        for at in DRAW.integers(0, 60, 5) if toxic else ():
            words[at] = str(DRAW.choice(insults))
        return " ".join(words[:20]) + ". " + " ".join(words[20:]) + "."

    texts = [text(i % 4 == 0) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, label int")
    spelled = ". ".join("i d i o t m-o-r-o-n scum.bag".split("  ") + prose(8) + ["half-wit id.iot"])
    model = toxicity.learn_toxicity(frame(spark, texts), labels)
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(frame(spark, [*texts, None, "", spelled]), model).collect()}
    right = [got[i]["predicted"] == (i % 4 == 0) for i in range(300, 400)]
    assert np.mean(right) > 0.95 and got[402]["predicted"] == 1 and got[400]["score"] == got[401]["score"] < 0.7
    assert toxicity.learn_toxicity(frame(spark, texts), labels.where("label = 0")) is None


def test_remembered_words_take_little_memory():
    landmarks = ["idiot", "harmless"]
    model = toxicity.ToxicityModel(toxicity._landmark_table(landmarks), np.array([1, -1], np.float32), 0.0, np.array([1.0, 1.0, 0.0]))
    texts = [" ".join(f"{a}{b}{c}{d}" for b in SYLLABLES for c in SYLLABLES for d in SYLLABLES) + " idiot" for a in SYLLABLES]
    tracemalloc.start()
    first = model.score(texts)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(model.known) > 20_000 and held < 20 * len(model.known)
    assert (model.score(texts) == first).all()


def test_quality_on_held_out_texts(spark):
    def text(good: bool) -> str:
        words = prose(80)
        return " ".join(words) if good else " | ".join(w.upper() + "!!" for w in words)

    texts = [text(i % 3 > 0) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, label int")
    network = quality.learn_quality(frame(spark, texts), labels)
    got = {r["doc_id"]: r for r in quality.score_quality(frame(spark, [*texts, None, "", text(False) * 40]), network).collect()}
    assert np.mean([got[i]["predicted"] == (i % 3 > 0) for i in range(300, 400)]) > 0.95
    assert got[402]["predicted"] == 0 and got[400]["score"] == got[401]["score"]
    assert quality.learn_quality(frame(spark, texts), labels.limit(0)) is None


def test_insults_far_into_a_text_and_in_another_script_are_learned(spark):
    # Made-up texts; the mild insults stand for worse ones.
    insults, letters = ["болван", "негодяй"], list("авеиклмнорст")

    def text(toxic: bool) -> str:
        start = ". ".join(" ".join(prose(12)) for _ in range(90))
        end = ["".join(DRAW.choice(letters, 6)) for _ in range(60)]
        for at in DRAW.integers(0, 60, 5) if toxic else ():
            end[at] = str(DRAW.choice(insults))
        return start + ". " + " ".join(end) + "."

    texts = [text(i % 2 == 0) for i in range(240)]
    assert min(t.index("болван") for t in texts if "болван" in t) > 4000
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(180)], "doc_id long, label int")
    got = toxicity.score_toxicity(frame(spark, texts), toxicity.learn_toxicity(frame(spark, texts), labels)).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in got if r["doc_id"] >= 180]) > 0.9


def test_the_network_tells_all_bytes_apart():
    assert len(np.unique(quality.CODES, axis=0)) == 256 and not quality.CODES[0].any()
