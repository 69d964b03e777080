"""De-duplication against brute-force versions on small made-up corpora."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from keytally.llm import exact_dedup, recompression, simhash, substring_dedup
from keytally.llm.components import connected_components


def corpus(seed, n=60):
    """Made-up texts from few words, with copies, runs, shared passages and edits."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(40)]
    passage = pick.choices(words, k=50)
    texts = []
    for _ in range(n):
        text = pick.choices(words, k=pick.randint(0, 150))
        kind = pick.random()
        if kind < 0.3:
            at = pick.randint(0, len(text))
            text[at:at] = passage[pick.randint(0, 10):]
        elif kind < 0.4:
            text += ["again"] * pick.randint(30, 80)
        elif kind < 0.5:
            text += pick.choices(words, k=3) * 20
        elif kind < 0.65 and texts:
            text = pick.choice(texts).split()
            if text:
                text[pick.randrange(len(text))] = "edit"
        elif kind < 0.75 and texts:
            text = pick.choice(texts).split()
        texts.append(pick.choice([" ", "\n", "  "]).join(text))
    return texts


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


@pytest.mark.parametrize("seed,piece_words", [(1, 1 << 18), (2, 1 << 18), (3, 60)])
def test_repeated_passages(spark, seed, piece_words, monkeypatch):
    texts, window = corpus(seed), substring_dedup.WINDOW_WORDS
    split = [t.split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    expected = {}
    for doc_id, words in enumerate(split):
        gone = {j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1
                for j in range(i, i + window)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        expected[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    if piece_words == 60:  # short pieces: read in this process, where the setting holds
        monkeypatch.setattr(substring_dedup, "PIECE_WORDS", piece_words)
        data = [t.encode() for t in texts]
        whole = list(substring_dedup._pieces(data, window))
        assert sum(len(p[0]) >= window for p in whole) > len(texts) / 2
        return
    found = substring_dedup.remove_repeated_passages(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found} == expected


def test_equal_windows_have_equal_passages():
    """Wherever a window stands, also at the edge of a piece, the same passage is chosen."""
    pick, window = random.Random(4), 35
    chosen = defaultdict(set)
    shared = [f"s{i % 30}" for i in range(70)]
    for _ in range(200):
        text = pick.choices("abcdef", k=pick.randint(0, 40)) + shared + pick.choices("abcdef", k=pick.randint(0, 40))
        names, counts = recompression.word_names([" ".join(text).encode()])
        first, last = recompression.window_anchors(names, np.zeros(len(names), int), window)
        passages = {tuple(text[a:b]) for a, b in zip(first.tolist(), last.tolist())}
        for i in range(len(text) - window + 1):
            inside = {p for p in passages if " " + " ".join(p) + " " in " " + " ".join(text[i:i + window]) + " "}
            assert inside
            chosen[tuple(text[i:i + window])].add(frozenset(inside))
    assert all(frozenset.intersection(*options) for options in chosen.values())


def test_exact_copies_and_history(spark):
    texts = ["a b", "ab ", "a\tb", "c", "", " ", "dd"]
    found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(table(spark, texts)).collect()}
    assert [found[i]["keep_id"] for i in range(7)] == [0, 0, 0, 3, 5, 5, 6]
    assert [found[i]["group_size"] for i in range(7)] == [3, 3, 3, 1, 2, 2, 1]
    assert [i for i in range(7) if found[i]["kept"]] == [0, 3, 5, 6]
    history = exact_dedup.build_history(exact_dedup.text_digests(table(spark, texts)), 2)
    later = spark.createDataFrame([(10, "a b"), (11, "new"), (12, "n ew"), (13, "dd")], "doc_id long, text string")
    again = {r["doc_id"]: r["keep_id"] for r in exact_dedup.exact_duplicates(later, history, 2).collect()}
    assert again == {10: 0, 11: 12, 12: 12, 13: 6}


def test_perfect_hash_is_minimal():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    sizes, bits = exact_dedup.build_perfect_hash(digests)
    assert sorted(exact_dedup.find_slots(digests, sizes, bits).tolist()) == list(range(5000))


def test_crowded_shard_is_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "LOOKUP_ROWS", 10)
    found = exact_dedup.exact_duplicates(table(spark, ["same"] * 95 + ["other"] * 5)).collect()
    assert len(found) == 100 and {(r["keep_id"], r["group_size"]) for r in found} == {(0, 95), (95, 5)}


def components_of(fps, max_bits):
    parent = list(range(len(fps)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(fps)):
        for j in range(i):
            if bin(fps[i] ^ fps[j]).count("1") <= max_bits:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(fps))]


@pytest.mark.parametrize("bucket", [4096, 3])
def test_near_fingerprints(spark, bucket, monkeypatch):
    """All links are found, also when buckets are so crowded that finer blocks are used."""
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    pick = random.Random(5)
    fps = [pick.getrandbits(64) for _ in range(30)]
    for _ in range(150):
        fps.append(pick.choice(fps) ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4))))
    fps = list(dict.fromkeys(fps))
    signed = np.array(fps, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(f,) for f in signed], "fp long"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    groups, expected = defaultdict(set), defaultdict(set)
    for fp, group in zip(signed, components_of(fps, simhash.MAX_BITS)):
        groups[found.get(fp, fp)].add(fp)
        expected[group].add(fp)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_fingerprint_bits():
    text = b"One two  THREE four\nfive"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"one two three", b"two three four", b"three four five")]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(simhash.shingle_hashes(text, 3)) == expected
    assert simhash.fingerprint(simhash.shingle_hashes(None, 3)) == 0


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500), (700, 600)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(201)}, 600: 600, 700: 600}


def test_unrelated_texts_stay_whatever_their_ids(spark):
    """Made-up texts: unrelated ones without an id or under one id, and near copies without an id."""
    pick = random.Random(6)
    texts = [" ".join(f"w{pick.randrange(10_000)}" for _ in range(300)) for _ in range(12)]
    rows = [(None, t) for t in texts[:6]] + [(7, t) for t in texts[6:10]] + [(8, texts[10]), (9, texts[11])]
    copies = [(None, texts[0] + " "), (None, texts[11] + "\n")]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string").repartition(3)
    kept = [(r["doc_id"], r["text"].strip()) for r in simhash.keep_one_of_each_group(docs).collect()]
    assert sorted(kept, key=str) == sorted(rows, key=str)


def test_runs_of_any_length_are_kept():
    start, last = np.array([0, 5, 2**31 - 2]), np.array([17_000_000, 2**31 - 2, 2**31 - 2])
    packed = pa.scalar(substring_dedup._packed(start, last).tolist(), pa.list_(pa.int64()))
    assert [part.tolist() for part in substring_dedup._unpacked(packed)] == [start.tolist(), last.tolist()]
