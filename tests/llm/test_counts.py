"""Operators whose results a plain program can state: compared with one."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from corpus import documents, texts
from tokenizers import Tokenizer

from starloom.llm import context_mixing, jobs, mixture, packing, quality_rules, secrets, simhash, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def ids_of(file: str, text: str | None) -> np.ndarray:
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    return np.array([*t.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def test_packing_places_every_piece_once_without_gaps(spark):
    rows, capacity = texts(), 64
    out = packing.pack_documents(documents(spark, rows), jobs.tokenizer_file("word_bpe_49k.json"), capacity).collect()
    want = {(i, k): (k * capacity, len(p), zlib.crc32(p.tobytes())) for i, t in enumerate(rows)
            for ids in [ids_of("word_bpe_49k.json", t)]
            for k, p in enumerate(ids[a:a + capacity] for a in range(0, len(ids), capacity))}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in out} == want and len(out) == len(want)
    sequences = defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= math.ceil(sum(r.length for r in out) / capacity) + 1


def test_plan_stays_near_the_lower_bound():
    rng = np.random.default_rng(3)
    lengths = np.minimum(512, rng.lognormal(4.5, 1, 5000).astype(int) + 1)
    histogram = np.bincount(lengths, minlength=513)
    runs = packing.plan_runs(histogram)
    placed = Counter()
    for length, first, last, _, _ in runs:
        placed[length] += last - first + 1
    assert placed == Counter(lengths.tolist())
    assert max(s + b - a for _, a, b, s, _ in runs) + 1 <= 1.01 * lengths.sum() / 512 + 1


def test_fitted_patterns_place_most_pieces():
    rng = np.random.default_rng(4)
    lengths = rng.gamma(1.5, 400, 20_000).astype(int) % 2047 + 1
    histogram = np.bincount(lengths, minlength=2049)
    patterns, repeats = packing.fit_patterns(histogram)
    assert (patterns.sum(axis=1) == 2048).all() and (histogram[patterns[patterns > 0]] > 0).all() and (repeats > 0).all()
    assert len(patterns) < 3 * 2048 and len(np.unique(patterns, axis=0)) == len(patterns)
    used = np.bincount(patterns.ravel(), np.repeat(np.floor(repeats + 0.5), packing.PLACES), 2049)
    assert np.minimum(used, histogram)[1:].sum() > 0.8 * len(lengths)
    runs = packing.plan_runs(histogram)
    assert max(s + b - a for _, a, b, s, _ in runs) + 1 <= math.ceil(lengths.sum() / 2048) + 1


def test_best_patterns_are_the_best_of_all():
    rng = np.random.default_rng(5)
    gain = np.where(rng.random(25) < 0.7, rng.normal(size=25), -np.inf)
    gain[0] = 0
    every = [(a, b, c, 24 - a - b - c) for a in range(25) for b in range(a + 1) for c in range(b + 1) if 0 <= 24 - a - b - c <= c]
    found = packing.best_patterns(gain)
    assert gain[found].sum(axis=1).max() == pytest.approx(max(gain[list(p)].sum() for p in every))


def test_simhash_links_equal_brute_force(spark):
    rows = texts(40)
    base = rows[3]
    rows += [base + f" extra{k}" for k in range(30)]
    out = by_id(simhash.near_duplicates(documents(spark, rows)))

    def fingerprint(text):
        words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0

    prints = [fingerprint(t) for t in rows]
    assert {i: r.bits % 2**64 for i, r in out.items()} == dict(enumerate(prints))
    label = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    label[a] = label[b] = min(label[a], label[b])
    assert {i: r.component_id for i, r in out.items()} == dict(enumerate(label))
    kept = simhash.keep_first_of_group(documents(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))
    assert kept.columns == documents(spark, rows).columns


@pytest.mark.parametrize("flips", [(0, 1), (5, 40), (13,), (), (62, 63), (1, 2, 3)])
def test_fingerprints_within_two_bits_are_linked(spark, flips):
    base = 0x0123456789ABCDEF
    other = base
    for k in flips:
        other ^= 1 << k
    prints = spark.createDataFrame({(v - 2**64 if v >> 63 else v): n for n, v in enumerate({base, other})}.items(),
                                   "bits long, node long")
    assert simhash.near_links(prints).count() == (1 if 0 < len(flips) <= 2 else 0)


def test_secrets_equal_plain_patterns(spark):
    # Credentials below are made up for the test.
    key = "AKIA" + "Q7" * 10
    rows = [*texts(10), f"password=abc {key} x", 'é Token: "abcdefgh" api_key = secret=abcdef', f"{'0a1b2c3d' * 5} AKIA12",
            "secret: token: abcdefgh", "aws Zx9Kq2Lm7Pw4Rt8Yv3Bn6Hd1 plain-long-dashed-words-here-too", "PASSWD=a.b-c/d+e", None,
            """{'ApiKey': 'a1_b2=c3', "TOKEN"  =  "short", passwd:=abcdefg}""", "api-key=abcdefgh secret\t=abcdefgh token:\nabcdefgh"]
    out = by_id(secrets.secret_report(documents(spark, rows)))
    # Written out here, so that an error in the library's own pattern shows.
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = (("assign", re.compile(assign), lambda m: len(m[2]) >= 6),
                ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
                ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24))
    for i, text in enumerate(rows):
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, p, ok) in enumerate(patterns)
                       for m in p.finditer(text or "") if ok(m))
        joined = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)
        got = out[i]
        assert got.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), text
        assert (got.n_assign, got.n_access, got.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        assert set(joined.split(",")) - {""} <= set(got.spans.split(","))
    random_key = next(i for i, t in enumerate(rows) if t and t.startswith("aws"))
    assert out[random_key].spans == "entropy:4:28"


def test_keys_without_digits_are_found_and_words_are_not(spark):
    # Made-up keys.
    keys = ["ZxQkqLmTPwVRtbYvGBnJHdMc", "qWeRTyuIOpaSDfgHJklZ", "ZxQkqLmTPw/VRtbYvGBnJHdMc"]
    words = ["internationalisationproblem", "UNCOPYRIGHTABLE_DERMATOGLYPHICS", "getUserProfileByNumberAndKey", "/var/lib/Some-Quick/jumpedWolf"]
    out = by_id(secrets.secret_report(documents(spark, [f"see {s} here" for s in keys + words])))
    assert [out[i].spans for i in range(len(out))] == [f"entropy:4:{4 + len(k)}" for k in keys] + [""] * len(words)


def test_redaction_masks_spans_and_keeps_the_rest(spark):
    # Made-up credentials.
    rows = ["é password=abcdef1 and AKIA" + "Z9" * 8 + " end", "clean text", None, ""]
    out = {r.doc_id: r for r in secrets.redact_secrets(documents(spark, rows)).collect()}
    assert out[0].text == "é [SECRET] and [SECRET] end" and out[0].n_chars == len(out[0].text)
    assert (out[1].text, out[2].text, out[3].text) == ("clean text", None, "") and out[1].size == "x"


def test_window_entropy_is_the_highest_of_all_windows(spark):
    from pyspark.sql import functions as F

    strings = ["aaaaaaaaaaaaaaaaaaaaabcdefghij0123456789", "abcabcabcabcabcabcabcabc", "short"]
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    got = [r[0] for r in df.select(secrets.window_entropy(F.col("s"))).collect()]

    def entropy(w):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(w).values())

    want = [max([entropy(s[i:i + 20]) for i in range(len(s) - 19)], default=0) for s in strings]
    assert got == pytest.approx(want, abs=1e-9)


def test_long_strings_take_time_in_proportion(spark):
    # Made-up keys, and dashed words, of up to 100,000 characters.
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

    def seconds(*rows):
        began = time.monotonic()
        out = by_id(secrets.secret_report(documents(spark, list(rows))))
        return time.monotonic() - began, [out[i].spans for i in range(len(rows))]

    seconds("warm up " + letters)
    short, long = ("".join(rng.choices(letters, k=n)) for n in (10_000, 100_000))
    took, spans = seconds(short)
    longer, more = seconds(long, "some-" * 20_000)
    assert spans == ["entropy:0:10000"] and more == ["entropy:0:100000", ""]
    assert longer < 15 * took + 10


def test_quality_measures_equal_plain_counts(spark):
    rows = [*texts(20), "a b c a b c d", "x y x y x y", "l one\nl two\nl one\n\n\nl one", "UP CASE TEXT " * 30]
    out = by_id(quality_rules.apply_policy(quality_rules.rule_ledger(documents(spark, rows))))
    for i, text in enumerate(rows):
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        got = out[i]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        if len(words) < 50 or 100 * len(covered) > 50 * len(words):
            assert not got.kept


def test_rule_ablation_counts_sole_reasons(spark):
    ledger = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, 2), (5, 2)], "doc_id long, failed long")
    got = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.rule_ablation(ledger, 1).collect()}
    assert got == {"few_words": (2, 1), "repeated_words": (3, 2)}


def test_mixture_meets_water_filled_targets(spark):
    rows = texts(200)
    docs = documents(spark, rows)
    out = mixture.mix_sources(docs, (5.0, 2.0, 1.0), 1.5, 2.0).collect()
    size = {i: len(WORD.findall(t or "")) for i, t in enumerate(rows)}
    source = {r.doc_id: r.source for r in docs.collect()}
    total = Counter()
    for i, n in size.items():
        total[source[i]] += n
    weight = dict(zip(sorted(total, key=lambda s: (s is None, s or "")), (5, 2, 1), strict=True))
    left, target, free = 1.5 * sum(total.values()), {}, set(total)
    while True:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 2 * total[s]}
        if not over:
            break
        for s in over:
            target[s] = 2 * total[s]
            left -= target[s]
        free -= over
    target |= {s: weight[s] * level for s in free}
    taken = Counter()
    for r in out:
        assert r.size == size[r.doc_id] and r.source_size == total[source[r.doc_id]] and 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(target[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
    assert len(out) == len(rows)
    for s, n in taken.items():
        assert n == pytest.approx(target[s], abs=5)
    mixed = mixture.mixed_documents(docs, (5.0, 2.0, 1.0), 1.5, 2.0)
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(WORD.findall(r.text or ""))
    assert +words == {r.doc_id: r.taken for r in out if r.taken} and mixed.columns == docs.columns


def test_mixture_cuts_one_document_of_a_source_at_most(spark, monkeypatch):
    monkeypatch.setattr(mixture, "STEPS", 2)
    docs = documents(spark, texts(200))
    source = {r.doc_id: r.source for r in docs.collect()}
    out = mixture.mix_sources(docs, (5.0, 2.0, 1.0), 0.7, 2.0).collect()
    cut = Counter(source[r.doc_id] for r in out if r.size and r.taken % r.size)
    assert cut and max(cut.values()) == 1
    for s in set(source.values()):
        some = [r for r in out if source[r.doc_id] == s]
        assert sum(r.taken for r in some) == pytest.approx(some[0].target, abs=1)


@pytest.mark.parametrize("bits", [3, 16, 32])
def test_ids_survive_the_range_coder(bits):
    rng = np.random.default_rng(bits)
    for n in (0, 1, 3, 5000):
        ids = np.repeat(rng.integers(0, 2**bits - 1, n), 1 + (bits == 3))[:n]
        blocks, checksums = token_files.encode_ids(ids)
        assert (token_files.decode_ids(blocks, checksums, n) == ids).all()
    damaged = [blocks[0][:8] + b"\x00\x01\x02\x03" + blocks[0][12:], *blocks[1:]]
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_ids(damaged, checksums, n)


def test_frequent_ids_cost_few_bits_in_any_order():
    # Without any order between ids only their own counts can tell them.
    rng = np.random.default_rng(5)
    known = rng.choice(50_000, 200, replace=False)
    ids = known[np.minimum(rng.geometric(0.2, 40_000) - 1, 199)]
    chances = np.unique(ids, return_counts=True)[1] / len(ids)
    entropy = -(chances * np.log2(chances)).sum()
    assert 8 * sum(map(len, token_files.encode_ids(ids)[0])) / len(ids) < 1.25 * entropy


def test_token_files_hold_every_text_in_order(spark, scratch):
    rows = texts()
    path = f"{scratch}/ids"
    token_files.write_token_files(documents(spark, rows).repartition(5), path, jobs.tokenizer_file("byte_bpe_50k.json"))
    out, start = by_id(token_files.token_index(spark, path)), 0
    for i, text in enumerate(rows):
        ids = ids_of("byte_bpe_50k.json", text)
        assert (out[i].start, out[i].n_tokens, out[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_keep_documents_without_an_id_and_their_neighbours(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 5)
    rows = [(None, "one"), (None, "one"), (None, "one"), (3, "two words"), (7, None), (7, "three more words"), (7, "three more words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = f"{scratch}/ids"
    token_files.write_token_files(docs, path, jobs.tokenizer_file("byte_bpe_50k.json"))
    out = sorted(token_files.token_index(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in out] == [doc_id for doc_id, _ in rows]
    assert Counter(r.ids_crc32 for r in out) == Counter(zlib.crc32(ids_of("byte_bpe_50k.json", t).tobytes()) for _, t in rows)
    assert [r.start for r in out] == [sum(r.n_tokens for r in out[:i]) for i in range(len(out))]


def test_codebook_counts_the_words_of_all_texts(spark):
    train = spark.range(20_000).selectExpr("id doc_id", "concat('w', id div 2) text")
    book = context_mixing.learn_codebook(train)
    assert set(book.words) == {context_mixing.ESCAPE, context_mixing.END, *(f"w{i}" for i in range(10_000))}


def test_words_outside_the_tree_are_contexts_of_their_own():
    book = context_mixing.Codebook.of({"a": 5}, 3, {ord("x"): 4, ord("y"): 4}, 4, 0)
    words = book.pieces([["x", "a"], ["y", "a"], ["x", "a"]])[0][0]
    after = words.codes[1].reshape(3, -1)[:, 1]  # "a" after one known word
    assert after[0] == after[2] != after[1]


def test_contexts_dont_share_counts():
    words = {f"w{i}": 1 for i in range(100_000)}
    pieces = context_mixing.Codebook.of(words, 1, {}, 0, 0).pieces([list(words)])[0][0]
    begins = np.flatnonzero(np.diff(pieces.text, prepend=-1) | (pieces.length == context_mixing.PIECE))
    contexts = pieces.codes[1, begins] >> np.uint64(context_mixing.PIECE)
    assert len(np.unique(contexts)) == len(contexts)


def test_path_logits_equal_plain_counts():
    rng, bits = np.random.default_rng(3), context_mixing.PIECE
    codes = np.unique(rng.integers(0, 4 << bits, 500).astype(np.uint64))
    counts = rng.integers(0, 9, len(codes))
    got = context_mixing.path_logits(codes, counts)
    for i in range(0, len(codes), 37):
        for depth in range(bits):
            here, taken = (counts[codes >> np.uint64(d) == codes[i] >> np.uint64(d)].sum() for d in (bits - depth, bits - depth - 1))
            assert got[i, depth] == pytest.approx(math.log((taken + 0.3) / (here - taken + 0.3)), abs=0.01)


def test_weights_are_refined_from_the_first_decisions_on():
    rng = np.random.default_rng(4)
    lengths, owner = rng.integers(1, 13, 90), np.repeat([0, 2, 3], [5, 25, 60])
    logits = rng.normal(8, 16, (40, context_mixing.PIECE)).astype(np.int8)
    places = rng.integers(0, 40, (3, 90))
    pieces = context_mixing.Pieces(np.zeros((3, 90), np.uint64), lengths, owner)
    got = context_mixing.mixed_log_probability(logits, places, pieces, 4, 0)
    for text in range(4):
        seen = np.array([logits[places[:, i], d] for i in np.flatnonzero(owner == text) for d in range(lengths[i])], float)
        weights, total = np.array(context_mixing.START[0]), 0.0
        for at in range(0, len(seen), context_mixing.STEP):
            x = seen[at:at + context_mixing.STEP] * context_mixing.LOGIT_UNIT
            chance = 1 / (1 + np.exp(-x @ weights))
            total += np.log(chance).sum()
            weights = weights + context_mixing.RATES[0] * (1 - chance) @ x
        assert got[text] == pytest.approx(total, rel=1e-3)


def test_language_model_scores(spark):
    from pyspark.sql import functions as F

    rows = texts(150)
    docs = documents(spark, rows).withColumn("held_out", F.col("doc_id") % 10 == 0)
    out = by_id(context_mixing.score_texts(docs))
    tokens = [[*WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")), None] for t in rows]
    counts = Counter(w for i, words in enumerate(tokens) if i % 10 for w in words)
    n, v = sum(counts.values()), len(counts)
    for i, words in enumerate(tokens):
        got = out[i]
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert got.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
        assert got.score < 0 and got.held_out == (i % 10 == 0)
    held = [r for r in out.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_repeated_texts_and_null_ids_are_scored_each(spark):
    rows = [(1, "a b", False), (1, "a b", False), (None, "a c", False), (None, None, True), (2, "a z", None), (3, "b q", True)]
    out = context_mixing.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(5)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in out) == [(0, 1, 1), (0, 3, 3), (1, 3, 3), (1, 3, 3), (2, 3, 3), (3, 3, 2)]
    assert {r.train_tokens for r in out} == {12}


def test_code_counts_equal_plain_counts():
    rng = np.random.default_rng(7)
    codes, training = rng.integers(0, 50, 400).astype(np.uint64), rng.random(400) < 0.3
    found, counts = context_mixing.code_counts(codes, training)
    assert dict(zip(found.tolist(), counts.tolist())) == {c: int(training[codes == c].sum()) for c in set(codes.tolist())}
    assert (np.diff(found.astype(int)) > 0).all()
