"""Byte-pair encoding, whitening and the conversation trie against plain programs."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import documents, texts
from tokenizers import Tokenizer

from starloom.llm import bpe, conversation_trie, jobs, whitening

# Letters, marks, white space and pieces of special tokens that tokenizers treat in ways of their own.
LETTERS = "abcdefgqxz  '\n\tABΣσéǅİ ̈́가각ᄀ123½²!?.<|>endofxt\x85\xa0 \x1c　日\U0001f600'smdlrve"


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_fragments_give_the_ids_of_the_whole_text(file, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_CACHED", 3000)
    rng = random.Random(1)
    rows = ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    rows += [r + "<|endoftext|>" + r for r in rows[:50]] + ["qz" * 50_000, "#" * 3000]
    whole = Tokenizer.from_file(jobs.tokenizer_file(file))
    encoder = bpe.FragmentEncoder(open(jobs.tokenizer_file(file), encoding="utf-8").read())
    got = [packed for at in range(0, len(rows), 500) for packed in encoder.encode(rows[at:at + 500])]
    assert got == [np.array(e.ids, "<u4").tobytes() for e in whole.encode_batch(rows, add_special_tokens=False)]


def test_pairs_inside_no_token_are_cut():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    joined = bpe.FragmentEncoder(open(path, encoding="utf-8").read()).joined
    assert joined[ord("t"), ord("h")] and not joined[ord("q"), ord("z")]


def test_byte_letters_are_those_of_the_library():
    from tokenizers.pre_tokenizers import ByteLevel

    shown = ByteLevel(add_prefix_space=False, use_regex=False)
    for c in [*map(chr, range(128)), "\x80", "\xad", "\u07ff", "\uffff", "\U0010ffff"]:
        assert shown.pre_tokenize_str(c)[0][0] == "".join(chr(bpe.byte_letters()[b]) for b in c.encode())


def test_documents_are_encoded_and_decoded(spark):
    rows = [*texts(), texts()[0], "<|endoftext|> x"]
    docs = documents(spark, rows).unionByName(documents(spark, rows[:1]))
    path = jobs.tokenizer_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    want = []
    for i, text in [*enumerate(rows), (0, rows[0])]:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), whole.decode(ids, skip_special_tokens=False))]
        want.append((i, len(ids), *digests))
    assert Counter(map(tuple, bpe.round_trip_digests(docs, path).collect())) == Counter(want)
    assert bpe.round_trip_digests(docs.limit(0), path).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in rows], "vec_id long, embedding array<float>, component string, n int")


def test_whitening_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS_PER_BLOCK", 16)
    monkeypatch.setattr(whitening, "COLUMNS_PER_BLOCK", 3)
    rng = np.random.default_rng(2)
    good = (rng.standard_normal((90, 7)) * np.arange(1, 8)).astype(np.float32)
    good[:, 6] = 0.5  # no variance
    good[50:] = good[50]  # one vector many times
    unusable = [None, [], [None] * 7, [float("nan")] * 7, [float("inf")] + [0.0] * 6, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(100 + i, v) for i, v in enumerate(unusable)]
    out = whitening.whiten(vectors(spark, rows).repartition(4), 4).collect()
    x = np.floor(good.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = ((x - sums / n) @ axes[:, ::-1])[:, :4] / np.sqrt(values[::-1][:4])
    got = np.zeros((90, 4))
    for r in out:
        got[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, int(((n * x[r.vec_id] - sums) ** 2).sum())) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum())
    assert len(out) == got.size and {r.vec_id for r in out} == set(range(90))
    np.testing.assert_allclose(np.abs(got), np.abs(want), atol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_vectors_without_variance_give_no_rows(spark, rows):
    out = whitening.whiten(vectors(spark, rows))
    assert out.count() == 0 and out.columns[:2] == ["vec_id", "component"]


def plain_trie(conversations: dict[int, tuple]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for p, some in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            saved[p[:d]] += (len(some) - 1) * len(p[-1][1]) if p else 0
    return {(min(some), len(p), min(members[p[:-1]]) if p else None, len(some), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, some in members.items()}


def test_trie_equals_a_plain_one(spark, monkeypatch):
    # Ranges of two turns and two ids, so that conversations and end lists span several.
    monkeypatch.setattr(conversation_trie, "RANGE_BITS", 1)
    monkeypatch.setattr(conversation_trie, "LIST_BITS", 1)
    rng = random.Random(4)
    # Made-up turns; many conversations are equal or begin alike.
    made = {c: tuple((rng.choice(["user", ""]), rng.choice(["a", "é\U0001f600", "", "long text"]))
                     for _ in range(rng.choice([1, 2, 3, 9]))) for c in range(-5, 150)}
    made |= {c: made[7] for c in range(200, 240)}
    rows = [(c, None if k == 0 else k * 3, role or None, text or None, 1, "z") for c, turns in made.items()
            for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "x", 1, "z")],
                                  "conv_id long, turn long, role string, text string, depth int, a string")
    without_turns = spark.createDataFrame([(500,), (-9,), (7,), (None,)], "conv_id long")
    got = conversation_trie.prefix_trie(table.repartition(5), without_turns).collect()
    assert {tuple(r) for r in got} == plain_trie(made | {500: (), -9: ()}) and len(got) == len({tuple(r) for r in got})
    assert conversation_trie.prefix_trie(table.limit(0)).count() == 0


def test_equal_turn_numbers_have_one_order(spark):
    # Made-up turns.
    rows = [(c, 1, "user", t) for c, some in ((1, "abc"), (2, "cab")) for t in some]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes = conversation_trie.prefix_trie(table).collect()
    assert sorted((r.depth, r.n_convs) for r in nodes) == [(0, 2), (1, 2), (2, 2), (3, 2)]
