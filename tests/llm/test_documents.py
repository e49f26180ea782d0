"""The corpus operators against plain, quadratic or row-by-row statements of what they return."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from litlake.llm import (
    embedding_dedup, exact_dedup, language_id, line_dedup, mixing, near_dedup, packing, quality, sharding, suffix_array, suffix_dedup,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def _rows() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, blank, null and long ones."""
    rng = random.Random(5)
    base, shared = _words(rng, 300), _words(rng, 60)
    texts = [None, "", " \n", "a", "A\ta", "!!!", base, base.replace(" ", "\n", 3), base, _words(rng, 20_000)]
    for _ in range(25):
        words = base.split(" ")
        for _ in range(rng.randint(1, 25)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [f"{_words(rng, 40)}\n{shared}\n{_words(rng, rng.randint(0, 50))}" for _ in range(15)]
    texts += [_words(rng, rng.randint(1, 80)) for _ in range(30)] + ["ab" * 400, "é" * 300]
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", None]), None, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups(links: list[tuple], nodes: list) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_exact_duplicates(docs, rows):
    bare = {r[0]: (r[1] or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"}) for r in rows}
    got = exact_dedup.exact_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        same = [i for i in bare if bare[i] == bare[r.doc_id]]
        keep = min(same, key=lambda i: (-len(rows[i][1] or ""), i))
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(same), r.doc_id == keep)
        assert r.text_sha256 == hashlib.sha256(bare[r.doc_id].encode()).hexdigest()
    assert exact_dedup.drop_exact_duplicates(docs).count() == len(set(bare.values()))


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(docs, rows, words):
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        n = min(words, len(w))
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _groups(links, list(sets))
    got = near_dedup.near_duplicates(docs, words=words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(1)
    for size, letters in ((1, 1), (2, 1), (40, 1), (60, 2), (300, 3), (300, 256)):
        for _ in range(20):
            text = rng.integers(0, letters, size).astype(np.uint8)
            assert suffix_array.suffix_array(text).tolist() == sorted(range(size), key=lambda i: text.tobytes()[i:])


def _assert_repeats_are_removed(docs, texts: dict[int, bytes]) -> None:
    size = 200
    seen = Counter(t[i : i + size] for t in texts.values() for i in range(len(t) - size + 1))
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got.keys() == texts.keys()
    for i, t in texts.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - size + 1):
            if seen[t[k : k + size]] > 1:
                gone[k : k + size] = True
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(t), gone.sum(), runs)
        assert bytes(got[i].kept) == np.frombuffer(t, np.uint8)[~gone].tobytes()


def test_repeated_strings_are_removed_everywhere(docs, rows):
    _assert_repeats_are_removed(docs, {r[0]: (r[1] or "").encode() for r in rows})


def test_a_common_passage_in_different_surroundings(spark, monkeypatch):
    """Made-up texts around one passage, with more fragments than one suffix array may hold."""
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 5000)
    dealt, split = [], suffix_dedup.split_frequent
    monkeypatch.setattr(suffix_dedup, "split_frequent", lambda cut: dealt.append(split(cut)) or dealt[-1])
    rng = random.Random(8)
    passage = _words(rng, 60)
    texts = [f"{_words(rng, 50)} {passage[: rng.choice([120, 190, 230, 300])]} {_words(rng, 50)}" for _ in range(80)]
    texts += [f"{_words(rng, 9)} {t[90:700]}" for t in texts[:9]]
    _assert_repeats_are_removed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), {i: t.encode() for i, t in enumerate(texts)})
    rare, frequent = dealt[0]
    assert frequent.count() > 5000 // 320
    assert all(r[1] <= 5000 for r in rare.groupBy("anchor").agg(F.sum(F.octet_length("bytes"))).collect())


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_bit_parallel_distance_equals_levenshtein(spark, edits):
    rng = random.Random(edits)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(0, 9)))
    pairs = spark.createDataFrame([(word(), word()) for _ in range(800)], "a string, b string")
    assert pairs.filter(line_dedup.within_edits(F.col("a"), F.col("b"), edits) != (F.levenshtein("a", "b") <= edits)).count() == 0
    marked = pairs.filter("a <> '' and b <> ''").withColumns({"m": line_dedup._marks(F.col("a")), "n": line_dedup._marks(F.col("b"))})
    assert marked.filter((F.levenshtein("a", "b") <= edits) & ~line_dedup.marks_allow(F.col("m"), F.col("n"), edits)).count() == 0


def test_repeated_lines(spark):
    line = "the quick brown fox jumps over it"
    texts = [f"{line}\nshort\n\n", f"{line[:-1]}\nshort", f"x{line}!\nshorT\n\n", None, "", f"{line[3:]}\nother"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.removed) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {0: (4, []), 1: (2, [0, 1]), 2: (4, [0]), 3: (0, []), 4: (1, []), 5: (2, [])}
    left = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert left == {0: texts[0], 1: "", 2: "shorT\n\n", 3: None, 4: "", 5: texts[5]}


def test_lines_of_a_large_group_of_near_copies(spark, monkeypatch):
    """Made-up lines that all share segments, compared in several blocks."""
    monkeypatch.setattr(line_dedup, "BLOCK", 16)
    rng, base = random.Random(9), "a line that very many documents hold with a few letters put in somewhere"
    def changed() -> str:
        at = rng.randrange(len(base))
        return base[:at] + "".join(rng.choice("xyz") for _ in range(rng.randint(0, 4))) + base[at:]
    lines = [changed() for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    pairs = spark.createDataFrame(list(enumerate(lines)), "i long, a string")
    links = pairs.crossJoin(pairs.toDF("j", "b")).filter((F.col("i") < F.col("j")) & (F.levenshtein("a", "b") <= 2)).select("i", "j").collect()
    first = _groups([tuple(r) for r in links], list(range(len(lines))))
    got = {r.doc_id: r.n_removed for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {i: int(first[i] != i) for i in first}


def test_shards_are_balanced_and_numbered(docs, rows):
    got = sharding.balanced_shards(docs, shards=4).collect()
    text = {r[0]: (r[1] or "").encode() for r in rows}
    assert {(r.doc_id, r["size"], r.text_crc32) for r in got} == {(i, len(t) + 8, zlib.crc32(t)) for i, t in text.items()}
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_place_levels_all_components():
    loads = np.random.default_rng(2).pareto(2, (5000, 3)) + 0.01
    to = sharding.place(loads, 8, (1.0, 1.0, 1.0))
    share = np.array([loads[to == k].sum(axis=0) for k in range(8)]) / loads.sum(axis=0)
    assert np.abs(share - 1 / 8).max() < 0.005


def test_packed_tokens_round_trip(docs, rows):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {r[0]: np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1], "<u4") for r in rows}
    got = packing.pack_documents(docs, packing.default_vocabulary()).collect()
    sequences, covered = {}, Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
        covered.update((r.doc_id, k) for k in range(r.start, r.start + r.length))
    assert max(sequences.values()) <= packing.SEQUENCE_TOKENS
    assert set(covered.values()) == {1} and len(covered) == sum(map(len, ids.values()))


@pytest.mark.parametrize("text", ["a  b", "a   b \n c", " a", "a ", "\t a\n\n b", "it's  été 12 ..", "<|endoftext|> x"])
def test_word_by_word_ids_equal_whole_text_ids(text):
    tokenizer = packing.ByteTokenizer(packing.default_vocabulary())
    assert tokenizer.ids(text) == tokenizer._whole(text)


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = language_id.document_languages(spark, sf001).join(docs, "doc_id").filter("held_out")
    right, all_ = got.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert right >= 0.97 * all_


def test_codewords_differ_in_half_their_bits():
    for n in (1, 2, 4, 7, 30):
        words = language_id.codewords(n)
        assert all((a != b).sum() == (words.shape[1] + 1) // 2 for i, a in enumerate(words) for b in words[:i])


def test_quality_agrees_with_human_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").withColumnRenamed("quality", "human")
    got = quality.document_quality(spark, sf001).join(labels, "doc_id").select("quality", "human").collect()
    assert np.mean([(r.quality >= 0.5) == bool(r.human) for r in got]) >= 0.95


def test_raking_meets_all_marginals():
    rng = np.random.default_rng(3)
    codes = np.array([c.ravel() for c in np.indices((5, 4, 3))])
    tokens, targets = rng.integers(1, 1000, 60).astype(float), [rng.dirichlet(np.ones(n)) for n in (5, 4, 3)]
    weighted = tokens * mixing.rake(tokens, codes, targets)
    for code, target in zip(codes, targets):
        assert np.allclose(np.bincount(code, weighted) / weighted.sum(), target, atol=1e-5)


def test_mix_draws_the_share_asked_for(docs, rows):
    got = mixing.mix(docs, drawn=0.5).collect()
    assert len(got) == len(rows)
    assert abs(sum(r.tokens * r.probability for r in got) / sum(r.tokens for r in got) - 0.5) < 0.01


def test_drawn_tokens_meet_the_target_shares(spark, caplog):
    """Made-up texts of a large and a small source; the small one must be drawn several times."""
    docs = spark.createDataFrame([(i, "some words of a text", "en", "small" if i % 100 == 0 else "large") for i in range(4000)],
                                 "doc_id long, text string, lang string, source string")
    for targets, small in ((None, 0.01**0.8 / (0.01**0.8 + 0.99**0.8)), ({"source": {"small": 0.2, "large": 0.8}}, 0.2)):
        got = mixing.mix(docs, targets).collect()
        expected = {s: sum(r.tokens * r.probability for r in got if r.source == s) for s in ("small", "large")}
        assert abs(expected["small"] / sum(expected.values()) - small) < 1e-5
        assert abs(sum(expected.values()) - 0.8 * 5 * 4000) < 0.1
    assert not caplog.records
    drawn = Counter(r.source for r in mixing.draw(docs, targets).collect())
    assert drawn == Counter({s: sum(r.copies for r in got if r.source == s) for s in expected})
    assert abs(drawn["small"] / drawn.total() - 0.2) < 0.02
    mixing.mix(docs, {"source": {"small": 0.2, "large": 0.7, "absent": 0.1}})
    assert "'absent' gets 0.0000 instead of 0.1000" in caplog.text


@pytest.mark.parametrize("on_driver", [True, False])
def test_every_one_of_many_sources_keeps_its_share(spark, monkeypatch, caplog, on_driver):
    """Made-up texts of 1,500 sources in two languages, raked in memory and where they lie."""
    monkeypatch.setattr(mixing, "DRIVER_CELLS", 10_000 if on_driver else 0)
    rows = [("two words", lang, f"site{i}") for i in range(1500) for lang in ("en", "de") for _ in range(1 + i % 4)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    given = {"source": {f"site{i}": 1.0 + i % 3 for i in range(1500)}, "lang": {"en": 0.7, "de": 0.3}}
    tokens = {f"site{i}": 4 * (1 + i % 4) for i in range(1500)}
    for targets, wanted in ((given, given["source"]), (None, {s: n**0.8 for s, n in tokens.items()})):
        got = Counter()
        for r in mixing.mix(docs, targets).collect():
            got[r.source] += r.tokens * r.probability
            got[r.lang] += r.tokens * r.probability
        english, german = got.pop("en"), got.pop("de")
        total = english + german
        assert abs(english / total - (0.7 if targets else 0.5)) < 1e-4
        assert abs(total - 0.8 * sum(tokens.values())) < 0.1
        assert all(abs(got[s] / total - wanted[s] / sum(wanted.values())) < 1e-7 for s in wanted)
    assert not caplog.records


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * rng.choice([0, 0.1, 0.3])).tolist(), i % 2) for i in range(300)]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, rows[0][1], None), (304, [1.0, None] * 8, 1), (305, [1.0, 2.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    x = np.array([r[1] for r in rows[:300]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = (x @ x.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2) & ~np.eye(300, dtype=bool)
    want = _groups(list(zip(*np.nonzero(close))), list(range(306)))
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_vectors(vectors).collect()}
    assert got == {i: (int(close[i].sum()) if i < 300 else 0, want[i]) for i in range(306)}


def test_empty_tables(spark, empty):
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert near_dedup.near_duplicates(empty).count() == 0
    assert suffix_dedup.remove_repeats(empty).count() == 0
    assert line_dedup.repeated_lines(empty).count() == 0
    assert sharding.balanced_shards(empty).count() == 0
    assert packing.pack_documents(empty, packing.default_vocabulary()).count() == 0
    assert mixing.mix(empty).count() == 0
    assert language_id.predict_languages(empty, language_id.learn(empty)).count() == 0
    assert quality.score_quality(empty, quality.learn(empty)).count() == 0
    assert embedding_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
