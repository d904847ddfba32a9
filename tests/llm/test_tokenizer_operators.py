"""Piece coding, token alignment and collocations against the libraries and plain Python.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stumpline.llm import piece_coding, token_alignment
from stumpline.llm.piece_coding import PieceCoder, decode_ids, encode_texts, piece_model
from stumpline.llm.pieces import ChunkIds
from stumpline.llm.token_alignment import align_tokens, byte_model, score_links
from stumpline.session import work_table

SIGNS = [*"abcdeehlost  \n\t\r\r'';.()=<>/*-_01239AZé▁\xa0　œ漢字かな🙂\0́ß—…’{}\\#\x85\x1c²½Ⅷ",
         "'s", "'re", "<|endoftext|>", "<s>", "<0x0A>", " the", "      "]


def odd_texts(count: int, seed: int) -> list[str | None]:
    draw = random.Random(seed)
    texts = ["".join(draw.choices(SIGNS, k=draw.randint(0, 40))) for _ in range(count)]
    return [*texts, None, "", " ", " " * 77 + "end", "ab" * 4000, "é" * 300]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=piece_model())


def test_pieces_equal_the_library(spark, library):
    texts = odd_texts(3000, 1)
    documents = spark.createDataFrame(
        [(i % 2900 or None, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = decode_ids(encode_texts(documents, piece_model()), piece_model()).collect()
    found = Counter((r.doc_id, r.ids, r.text) for r in rows)
    assert found == Counter(
        (i % 2900 or None, np.array(ids, "<u4").tobytes(), library.decode(ids))
        for i, t in enumerate(texts) for ids in [[1, *library.encode(t or ""), 2]])


def test_any_ids_decode_as_in_the_library(library):
    coder, draw = PieceCoder(piece_model()), random.Random(2)
    for _ in range(3000):
        ids = [draw.randint(0, draw.choice([270, 31999])) for _ in range(draw.randint(0, 8))]
        assert coder.decode(np.array(ids, np.int64)) == library.decode(ids)


def test_ever_new_words_take_no_more_memory_and_common_ones_stay():
    encoded = []

    def letters(chunk: str) -> list[int]:
        encoded.append(chunk)
        return [ord(c) for c in chunk]

    memory, common = 100_000, "the same words again"
    chunks = ChunkIds(letters, memory=memory)
    for i in range(200):
        texts = [" ".join(f"{common} {i:x}x{j:x}" for j in range(50)), "", common]
        ids, counts = chunks.encode(texts)[0]
        assert ids.tolist() == [ord(c) for c in "".join(texts)]
        assert counts.tolist() == [*map(len, texts)]
        assert chunks.held < 1.5 * memory
    assert encoded.count(" words") == 1


def test_coding_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(none, piece_model()), piece_model()).count() == 0


def plain_alignment(text: str, library, tokenizer, byte_of: dict) -> tuple[list, list, list]:
    """Ids of both tokenizers and their groups, by walking through the text."""
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = library.encode(text)
    bytes_a = [bytes(byte_of[c] for c in tokenizer.id_to_token(i)) for i in a]
    bytes_b = [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
               else library.id_to_piece(i).replace("▁", " ").encode() for i in b]
    whole = (" " + text).encode()
    if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return [], [], []
    groups, i, j, end_a, end_b = [], 0, 0, 0, 0
    while i < len(a):
        start_i, start_j = i, j
        while i == start_i or end_a != end_b:
            if end_a <= end_b:
                end_a += len(bytes_a[i])
                i += 1
            else:
                end_b += len(bytes_b[j])
                j += 1
        groups.append((a[start_i:i], b[start_j:j]))
    return a, b, groups


def test_alignment_equals_plain_walk(spark, library):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(byte_model())
    tokenizer.encode_special_tokens = True
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    texts = odd_texts(1500, 3)
    plain = [plain_alignment(t or "", library, tokenizer, byte_of) for t in texts]
    linked = [Counter((x, y) for a, b in groups for x in a for y in b) for _, _, groups in plain]
    documents_with = Counter(pair for links in linked for pair in links)
    highest: dict[int, int] = defaultdict(int)
    for (x, _), n in documents_with.items():
        highest[x] = max(highest[x], n)
    expected = [
        (i, len(a), len(b), len(groups), links.total(),
         sum(m for (x, y), m in links.items() if documents_with[x, y] == highest[x]),
         sum(m * documents_with[pair] for pair, m in links.items()),
         ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups))
        for i, ((a, b, groups), links) in enumerate(zip(plain, linked))]

    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    aligned = work_table(align_tokens(documents, byte_model(), piece_model()).selectExpr(
        "*", "monotonically_increasing_id() AS row"), "aligned-test")
    for hot_pairs in (token_alignment.HOT_PAIRS, 50, 0):
        rows = score_links(aligned, hot_pairs).collect()
        assert sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups)
                      for r in rows) == expected


def test_merge_pieces_of_any_size_give_the_same_groups():
    draw = np.random.default_rng(4)
    for _ in range(200):
        a, b = (np.unique(np.append(draw.integers(1, 60, draw.integers(0, 40)), 60)) for _ in "ab")
        shared = np.intersect1d(a, b)
        for size in (1, 2, 7, 1000):
            in_a, in_b = token_alignment.group_tokens(a, b, size)
            assert in_a.tolist() == np.searchsorted(shared, a).tolist()
            assert in_b.tolist() == np.searchsorted(shared, b).tolist()


def plain_collocations(rows: list, top: int, min_count: int, cover_percent: int) -> list[tuple]:
    """Counts every phrase of every language and applies the definition to all."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = [w for w in re.split("[ \t]", piece) if w]
            n[lang or "und"] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:i + size] for p, a in frequent.items() for size in range(2, len(p))
                   for i in range(len(p) - size + 1) if 100 * a >= cover_percent * f[p[i:i + size]]}
        scored = []
        for p in frequent.keys() - covered:
            a = f[p]
            score, k = min((1000 * a * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_piece_coding_query_digests(spark, tmp_path, library):
    texts = ["Plain words.", None, "  two  spaces\n"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in piece_coding.run_piece_coding(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        ids = np.array([1, *library.encode(text or ""), 2], "<u4").tobytes()
        assert (rows[i].n_tokens, rows[i].ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
