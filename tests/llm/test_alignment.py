"""Aligned tokens against the tokenizers' own output, walked token by token."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keytally.llm import alignment
from keytally.llm.encoder import BYTE_LETTERS


@pytest.fixture(scope="module")
def files(tokenizers_dir):
    return [os.path.join(tokenizers_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def models(files):
    byte_level = Tokenizer.from_file(files[0])
    byte_level.encode_special_tokens = True
    return byte_level, SentencePieceProcessor(model_file=files[1])


def groups(text, models):
    """The groups of a text as pairs of id lists; none where a side spells it differently."""
    if not text:
        return []
    letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}
    a, b = models[0].encode(" " + text, add_special_tokens=False).ids, models[1].encode(text)
    spelled = ([bytes(letters[c] for c in models[0].id_to_token(i)) for i in a],
               [bytes([int(p[3:5], 16)]) if models[1].is_byte(i) else p.replace("▁", " ").encode()
                for i in b for p in [models[1].id_to_piece(i)]])
    if any(b"".join(side) != (" " + text).encode() for side in spelled):
        return []
    found, left, right, end_a, end_b = [], [], [], 0, 0
    a, b = [list(zip(ids, map(len, side))) for ids, side in zip((a, b), spelled)]
    while a or b:
        if end_a <= end_b:
            token, size = a.pop(0)
            left.append(token)
            end_a += size
        else:
            token, size = b.pop(0)
            right.append(token)
            end_b += size
        while end_b < end_a and b:
            token, size = b.pop(0)
            right.append(token)
            end_b += size
        if end_a == end_b:
            found.append((left, right))
            left, right = [], []
    return found


def test_pieces_equal_the_model(files, models):
    encoder, pick = alignment.PieceEncoder(files[1]), random.Random(3)
    for _ in range(5000):
        text = "".join(pick.choices(pick.choice([" ab\n", "the   in\n\t", "a▁ é日\n", "<0xAs>\r　 \x00", ");\r\n {"]), k=pick.randint(0, 14)))
        assert encoder.encode(text).tolist() == models[1].encode(text)


@pytest.mark.parametrize("limit", [0, 40, 500_000])
def test_counts_equal_a_plain_walk(spark, odd_docs, files, models, limit, tmp_path):
    made = [(i, text) for i, text in enumerate(["", "<|endoftext|> <s>", "a▁b", "x" * 3000, "Grüße, 日本語\r\n", "naïve naïve"] * 2)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(made, "doc_id long, text string"))
    alignment.align_documents(docs, *files).write.parquet(f"{tmp_path}/aligned")
    aligned = spark.read.parquet(f"{tmp_path}/aligned")
    counts = alignment.pair_counts(aligned)
    found = aligned.join(alignment.document_sums(aligned, counts, limit), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum").collect()
    texts = [(r.doc_id, groups(r.text, models)) for r in docs.collect()]
    links = [Counter((a, b) for left, right in parts for a in left for b in right) for _, parts in texts]
    docs_with, most = Counter(pair for own in links for pair in own), defaultdict(int)
    for (a, _), n in docs_with.items():
        most[a] = max(most[a], n)
    assert sorted(map(str, map(tuple, found))) == sorted(str((
        doc_id, sum(len(a) for a, _ in parts), sum(len(b) for _, b in parts), len(parts), sum(own.values()),
        hashlib.sha256(";".join("|".join(",".join(map(str, ids)) for ids in side) for side in parts).encode()).hexdigest()
        if parts else "", sum(n for pair, n in own.items() if docs_with[pair] == most[pair[0]]),
        sum(n * docs_with[pair] for pair, n in own.items()))) for (doc_id, parts), own in zip(texts, links))


def test_long_groups_are_counted_whole():
    a, b = np.array([1, 2] * 100), np.array([3] * 150)
    pairs, times = alignment.link_pairs(a, b, (np.array([0, 200]), np.array([0, 150])))
    assert dict(zip(pairs.tolist(), times.tolist())) == {1 << 32 | 3: 15_000, 2 << 32 | 3: 15_000}


def test_an_empty_table(spark, no_docs, files, tmp_path):
    alignment.align_documents(no_docs, *files).write.parquet(f"{tmp_path}/aligned")
    aligned = spark.read.parquet(f"{tmp_path}/aligned")
    assert alignment.document_sums(aligned, alignment.pair_counts(aligned)).collect() == []


def test_texts_are_aligned_many_at_a_time(files, models):
    aligner, pick = alignment.Aligner(*files), random.Random(5)
    texts = ["".join(pick.choices([*"ab.1é日 \n\t\r\v\x85\xa0　", "  ", "\n\n", " the"], k=pick.randint(0, 12))) for _ in range(3000)]
    texts += [None, "", "a▁b", " ", "\n"]
    sides, counts = aligner.tokens(texts)
    cuts = aligner.cuts(*sides)
    expected = [groups(text, models) for text in texts]
    for k in (0, 1):
        assert counts[k].tolist() == [sum(len(group[k]) for group in parts) for parts in expected]
        assert [part.tolist() for part in np.split(sides[k], cuts[k][1:-1])] == [group[k] for parts in expected for group in parts]
