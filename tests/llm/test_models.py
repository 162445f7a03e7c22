"""Learned operators by held-out accuracy, embeddings by brute force, and empty tables."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from corpus import SCHEMA, documents, texts

from starloom.llm import context_mixing, jobs, language, mixture, packing, quality_rules, secrets, simhash, toxicity, vectors
from starloom.sources.tables import read_table


def sentence(rng, lang: str, n: int = 40) -> str:
    """Invented words with the letters typical of a made-up language."""
    syllables = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "er", "ein"], "cc": ["жа", "по", "ми"]}[lang]
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages_and_mixed_spans(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    model = language.learn_languages(spark.createDataFrame([*rows, (900, None, "aa"), (901, "x", None)],
                                                           "doc_id long, text string, lang string"))
    new = [(sentence(rng, lang), lang) for lang in ["aa", "bb", "cc"] * 10]
    mixed = sentence(rng, "aa", 30) + " " + sentence(rng, "bb", 20)
    docs = documents(spark, [t for t, _ in new] + [mixed, None, "", "123 !!"])
    out = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert [out[i].lang_pred for i in range(30)] == [lang for _, lang in new]
    assert [(s.first_word, s.end_word, s.lang) for s in out[30].lang_spans] == [(0, 30, "aa"), (30, 50, "bb")]
    assert out[30].score == pytest.approx(0.6)
    assert [(out[i].lang_pred, out[i].score) for i in (31, 32, 33)] == [("und", 0.0)] * 3


def test_two_hundred_languages(spark):
    rng = random.Random(6)
    made = {"".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(12)): f"l{i:03}" for i in range(200)}
    rows = [(i, f"{word} {word}", lang) for i, (word, lang) in enumerate(made.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = language.identify_languages(docs, language.learn_languages(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in out} == {i: lang for i, _, lang in rows}


def test_word_scores_dont_depend_on_the_other_words():
    words = ["a", "banane", "b", "\u0436\u0438\u0437\u043d\u044c", "x" * 300]
    shares = np.random.default_rng(0).random((language.SLOTS, 3)).astype(np.float32)
    model = language.LanguageModel(["de", "en", "ru"], shares, {int(language.scripts_of(["a"])[0]): np.array([True, True, False])})
    together = model.word_scores(words)
    alone = np.concatenate([model.word_scores([w]) for w in words])
    np.testing.assert_allclose(together, alone, atol=1e-4)
    assert (together[:3, 2] < -900).all() and together[3].min() > -900


def test_labels_are_the_best_of_all_labellings():
    rng = np.random.default_rng(3)
    words = [f"word{i}" for i in range(30)]
    model = language.LanguageModel(["aa", "bb", "cc"], np.zeros((language.SLOTS, 3), np.float32), {}, switch=0.7)
    model.ids, model.used = {w: i for i, w in enumerate(words, 1)}, len(words)
    model.scores = np.vstack((np.zeros(3), rng.normal(size=(len(words), 3))))

    def total(rows, labels) -> float:
        return sum(model.scores[r, k] for r, k in zip(rows, labels, strict=True)) - 0.7 * np.count_nonzero(np.diff(labels))

    texts = [" ".join(rng.choice(words, n)) for n in [1, 2, 3, 7, 7, 5, 6, 4] * 3]
    for tokens, labels, _ in model.label(texts):
        rows = [model.ids[t] for t in tokens]
        best = max(total(rows, other) for other in product(range(3), repeat=len(rows)))
        assert total(rows, labels) == pytest.approx(best)


def test_languages_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    truth = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").select("doc_id", "lang").collect()}
    held = [r for r in jobs.detect_languages(spark, folder).collect() if r.held_out and truth[r.doc_id]]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) >= 0.98


def test_toxic_documents_are_found_and_others_kept(spark):
    # Made-up insults stand for toxic words.
    rng = random.Random(6)
    insults = ["zorgel", "blifter", "kwumpo"]

    def made(i):
        words = sentence(rng, "aa", 60).split()
        if i % 5 == 0:
            words[rng.randrange(60)] = rng.choice(insults)
        return " ".join(words)

    rows = [made(i) for i in range(600)]
    docs = documents(spark, [*rows, None, ""])
    labels = spark.createDataFrame([(i, i % 7 == 0, int(i % 5 == 0)) for i in range(400)] + [(401, None, None)],
                                   "doc_id long, low boolean, toxic int")
    model = toxicity.learn_toxicity(docs, labels, ("low", "toxic"))
    out = {r.doc_id: r.rejected for r in toxicity.score_toxicity(docs, model, "toxic").collect()}
    assert np.mean([out[i] == (i % 5 == 0) for i in range(400, 600)]) >= 0.98
    assert not out[600] and not out[601]
    kept = toxicity.drop_toxic(docs, model, "toxic")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, bad in out.items() if not bad)
    blank = toxicity.learn_toxicity(docs, labels.limit(0), ("low", "toxic"))
    assert toxicity.drop_toxic(docs, blank, "toxic").count() == docs.count()


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 32))
    rows = [(centres[i % 12] + rng.normal(size=32) * 0.12).astype(np.float32).tolist() for i in range(400)]
    rows[7] = rows[19] = rows[31]
    rows += [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, rows[7]]
    label = [(i % 12) % 5 if i != 405 else None for i in range(len(rows))]
    df = spark.createDataFrame([(i, v, k, "x") for i, (v, k) in enumerate(zip(rows, label, strict=True))],
                               "vec_id long, embedding array<float>, label int, size string")
    out = {r.vec_id: r for r in vectors.near_vectors(df, recall=0.99999).collect()}
    units = np.array(rows[:400], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    same = np.array(label[:400])[:, None] == np.array(label[:400])[None]
    linked = (units @ units.T >= 0.98) & same & ~np.eye(400, dtype=bool)
    component = np.arange(400)
    for _ in range(400):
        component = np.minimum(component, np.where(linked, component[None], 400).min(axis=1))
    assert [out[i].n_links for i in range(400)] == linked.sum(axis=1).tolist()
    assert [out[i].component_id for i in range(400)] == component.tolist()
    assert all((out[i].n_links, out[i].component_id, out[i].kept) == (0, i, True) for i in range(400, len(rows)))


def test_pairs_at_the_threshold_are_found_by_default(spark):
    rng = np.random.default_rng(8)
    first, other = rng.normal(size=(2, 1500, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.9805 * first + np.sqrt(1 - 0.9805 ** 2) * other
    rows = [(2 * i + k, v.tolist(), "x") for i, pair in enumerate(zip(first, near)) for k, v in enumerate(pair)]
    out = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    found = sum(r.n_links == 1 and r.component_id == r.vec_id - 1 for r in out if r.vec_id % 2)
    assert found >= 0.99 * 1500 and all(r.n_links <= 1 for r in out)


def test_large_buckets_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 8)
    rng = np.random.default_rng(8)
    rows = [(i, (np.ones(16) + rng.normal(size=16) * 0.01).tolist(), 1) for i in range(50)]
    out = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in out} == {(49, 0)}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int, low int")
    file = jobs.tokenizer_file("word_bpe_49k.json")
    assert packing.pack_documents(docs, file).count() == 0
    assert language.identify_languages(docs, language.learn_languages(docs)).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels, ("low", "toxic")), "toxic").count() == 0
    assert context_mixing.score_texts(docs.selectExpr("doc_id", "true held_out", "text")).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert mixture.mix_sources(docs, (1.0,)).count() == 0 and mixture.mixed_documents(docs, (1.0,)).count() == 0
    assert secrets.secret_report(docs).count() == 0 and quality_rules.rule_ledger(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0 and simhash.keep_first_of_group(docs).count() == 0


def test_repeated_rows_stay(spark):
    rows = texts(10)
    docs = documents(spark, rows)
    twice = docs.union(docs)
    assert packing.pack_documents(twice, jobs.tokenizer_file("word_bpe_49k.json")).select("sequence_id", "offset").distinct().count() \
        == 2 * packing.token_pieces(docs, jobs.tokenizer_file("word_bpe_49k.json"), 2048).count()
    assert simhash.near_duplicates(twice).count() == 2 * len(rows)
    assert secrets.secret_report(twice).count() == quality_rules.rule_ledger(twice).count() == 2 * len(rows)


def test_pipeline_keeps_the_columns_of_documents(spark, data_root):
    import corpus_pipeline

    folder = str(data_root / "sf0.001")
    docs = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    assert corpus_pipeline.run(spark, folder).count() > 0
