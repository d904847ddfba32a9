"""Text operators against brute-force versions, exact round trips and held-out labels.

Rows are built here; the texts, addresses and numbers in them are made up for the tests.
"""

from __future__ import annotations

import glob
import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stumpline.llm import (common, decontamination, fixity, licenses, mixing, near_duplicates,
                           personal_data, quality_model, repetition, token_codes, toxicity)
from stumpline.session import checkpoint_dir

DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string"
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re") for b in ("", "la", "ne", "so", "vi")]


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def rows(texts: list) -> list[tuple]:
    return [(i, t, "en", f"s{i % 3}", None, "clash") for i, t in enumerate(texts)]


# NULL, empty and blank texts, a very long one, odd white space, and repeats.
ODD_TEXTS = [None, "", " \n\t", "one", prose(1), prose(1), prose(2, 30_000), "x" * 200_000,
             "a b \u0085 c\x1cd", "É" * 50 + " ñ́", "@" * 3000, "1." * 3000, "+1" * 3000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    repeated = [(4, prose(1), "en", "s1", None, "clash")]
    no_names = [(100, prose(3), None, None, None, None), (101, None, None, None, None, None)]
    return spark.createDataFrame(rows(ODD_TEXTS) + repeated + no_names, DDL)


@pytest.fixture(scope="module")
def empty_docs(spark):
    return spark.createDataFrame([], DDL)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


# ---- shared helpers --------------------------------------------------------

def test_key_filter_holds_exactly_the_keys(spark):
    ids = [0, 1, 32767, 32768, common.FILTER_BITS - 1, -5, common.FILTER_BITS + 7]
    keys = spark.createDataFrame([(i,) for i in [*ids, None]], "id bigint")
    bits = common.key_filter(keys)
    places = np.flatnonzero(np.unpackbits(bits, bitorder="little")).tolist()
    assert set(places) == {i % common.FILTER_BITS for i in ids}
    docs = spark.createDataFrame([(i, 1, 2) for i in (0, 2, -5, 63, 32767, None)],
                                 "doc_id bigint, part int, mask int")
    among = common.rows_by_filter(docs, "doc_id", keys, among=True)
    others = common.rows_by_filter(docs, "doc_id", keys, among=False)
    assert {tuple(r) for r in among.collect()} == {(0, 1, 2), (-5, 1, 2), (32767, 1, 2)}
    assert {tuple(r) for r in others.collect()} == {(2, 1, 2), (63, 1, 2), (None, 1, 2)}


# ---- token store -----------------------------------------------------------

@pytest.mark.parametrize("top", [1, 255, 256, 65_536, 2 ** 31])
def test_packed_ids_round_trip_and_random_access(top):
    ids = np.random.default_rng(top).integers(0, top, 3000).astype(np.uint32)
    packed = token_codes.PackedIds(token_codes.pack_ids(ids))
    assert (packed.all() == ids).all() and len(packed) == len(ids)
    assert [packed[i] for i in range(0, 3000, 37)] == ids[::37].tolist()


def test_token_store_equals_the_tokenizer(spark, odd_docs, tmp_path):
    from tokenizers import Tokenizer

    json_text = token_codes.tokenizer_file()
    tokenizer = Tokenizer.from_str(json_text)
    extra = [(200, "it's <|endoftext|> <|EndOfText|> Σας ﬁ Ünï, ß. 12 ª", "", "", 0, "")]
    docs = odd_docs.union(spark.createDataFrame(extra, DDL))
    token_codes.write_token_store(docs, str(tmp_path / "t"), json_text)
    stored = sorted(token_codes.document_tokens(spark, str(tmp_path / "t"), with_ids=True).collect(),
                    key=lambda r: r["start"])
    source = sorted(docs.collect(), key=lambda r: (r["doc_id"], r["text"] or ""))
    start = 0
    for row, doc in zip(stored, source, strict=True):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [1]
        assert (row["doc_id"], row["start"], row["ids"]) == (doc["doc_id"], start, ids)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    wanted = {0: stored[0]["ids"][0], start - 1: 1, stored[5]["start"]: stored[5]["ids"][0]}
    assert token_codes.tokens_at(spark, str(tmp_path / "t"), list(wanted)) == wanted


def test_words_are_looked_up_once_a_group_and_keep_the_tokenizers_ids():
    class Counting(token_codes.WordEncoder):
        looked_up = 0

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    words = ["and", "été,", "don't", "x1!?", "Échos.", "a<b", "it's", "ab%%'", "(ab)", "ﬁ", "\u00a0x"]
    texts = [" ".join(words) + "\n"] * 50 + [None, "", " AND "]
    encoder = Counting(token_codes.tokenizer_file())
    ids, lengths = encoder.encode(pa.array(texts))
    expected = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(expected, []) and lengths.tolist() == [len(e) for e in expected]
    assert encoder.looked_up <= len(words) + 1


def test_token_store_of_an_empty_table(empty_docs):
    assert token_codes.store_tokens(empty_docs).count() == 0


# ---- quality model ---------------------------------------------------------

def sequential_perplexities(trusted: list[str], texts: list[str], order: int) -> list[float]:
    """Perplexities by the textbook recursion over dictionaries of word tuples."""
    padded = lambda t: ("<s>",) * order + tuple(t.split()) + ("</s>",)
    tables = {order: Counter(p[i - order + 1:i + 1] for t in trusted for p in [padded(t)]
                             for i in range(order, len(p)))}
    for n in range(order - 1, 0, -1):
        tables[n] = Counter(gram[1:] for gram in tables[n + 1])

    def discounts(table):
        n = [max(list(table.values()).count(k), 1) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.05) for k in (1, 2, 3)]

    taken = {n: discounts(table) for n, table in tables.items()}

    def p(gram):
        if not gram:
            return 1 / (len(tables[1]) + 1)
        table, less = tables[len(gram)], taken[len(gram)]
        after = [c for g, c in table.items() if g[:-1] == gram[:-1]]
        if not after:
            return p(gram[1:])
        seen, rest = table.get(gram, 0), sum(less[min(c, 3)] for c in after)
        return (seen - less[min(seen, 3)] + rest * p(gram[1:])) / sum(after)

    out = []
    for words in map(padded, texts):
        logs = [math.log(p(words[i - order + 1:i + 1])) for i in range(order, len(words))]
        out.append(math.exp(-sum(logs) / len(logs)))
    return out


@pytest.mark.parametrize("order", [2, 3])
def test_perplexities_match_the_textbook_recursion(spark, order):
    rng = random.Random(order)
    text = lambda words: " ".join(rng.choice(words) for _ in range(rng.randint(1, 40)))
    trusted = [text("abcde") for _ in range(12)]
    texts = [*trusted[:3], *[text("abcdxyz") for _ in range(8)], "x", "x y", trusted[0]]
    model, unknown = quality_model.kneser_ney(quality_model.count_ngrams(
        spark.createDataFrame([(t,) for t in trusted], "text string"), order), order)
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)],
                                 "doc_id bigint, lang string, text string")
    found = by_id(quality_model.perplexities(docs, model, unknown, order))
    assert np.allclose([found[i]["perplexity"] for i in range(len(texts))],
                       sequential_perplexities(trusted, texts, order), rtol=1e-5)


def test_word_pairs_are_counted_with_their_words(spark):
    texts = ["a b a b", None, " \t", "B\n c ", "a b"]
    counts = quality_model.count_ngrams(spark.createDataFrame([(t,) for t in texts], "text string"))
    hashed = {int(h): w for w, h in zip("abc", quality_model.word_hashes(pa.array(["a b c"]))[0])}
    word = lambda h: hashed.get(h % 2 ** 64, "|")
    found = {(word(r["w1"]), word(r["w0"])): r["times"] for r in counts.collect()}
    assert found == {("|", "a"): 2, ("a", "b"): 3, ("b", "a"): 1, ("b", "|"): 2, ("|", "b"): 1,
                     ("b", "c"): 1, ("c", "|"): 1}


def test_judging_quality_gives_back_the_disk_of_its_shuffles(spark):
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", "/tmp")
    shuffles = lambda: set(glob.glob(f"{folder}/blockmgr-*/*/shuffle_*.data"))
    docs = spark.createDataFrame([(i, prose(i), "en") for i in range(40)],
                                 "doc_id bigint, text string, lang string")
    before = shuffles()
    quality_model.judge_quality(docs, docs.select("doc_id"))
    until = time.monotonic() + 20
    while shuffles() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffles() - before


def test_packed_ngrams_reach_workers_in_small_batches_and_counts_are_removed(spark, monkeypatch):
    key, sizes = "spark.sql.execution.arrow.maxBytesPerBatch", []
    before, score = spark.conf.get(key), quality_model.perplexities
    monkeypatch.setattr(quality_model, "perplexities",
                        lambda *given: sizes.append(spark.conf.get(key)) or score(*given))
    work = checkpoint_dir(spark).removeprefix("file:")
    tables = lambda: set(glob.glob(f"{work}/ngrams-*"))
    docs = spark.createDataFrame([(i, prose(i), "en") for i in range(40)],
                                 "doc_id bigint, text string, lang string")
    there = tables()
    assert quality_model.judge_quality(docs, docs.select("doc_id")).count() == 40
    assert sizes == [str(quality_model.RECEIVED_BYTES)] and spark.conf.get(key) == before
    # Only the counts of single words are left, not those of the pairs.
    assert len(tables() - there) == 1


def test_a_language_with_few_trusted_documents_has_its_own_limit(spark):
    rare = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(8)]
    texts = [(i, prose(i), "en") for i in range(300)] + [(300 + i, t, "de") for i, t in enumerate(rare)]
    docs = spark.createDataFrame([*texts, (400, prose(400), "fr")], "doc_id bigint, text string, lang string")
    trusted = docs.where("doc_id < 304").select("doc_id")
    found = by_id(quality_model.judge_quality(docs, trusted))
    assert found[300]["limit"] > found[400]["limit"] > 0
    assert all(found[i]["kept"] for i in range(300, 308))


def test_quality_model_keeps_prose_and_drops_symbols(spark, odd_docs):
    clean = [(i, prose(i), "en", "s", 0, "") for i in range(300, 380)]
    junk = [(i, re.sub(" ", "%%#| ", prose(i)).upper(), "en", "s", 0, "") for i in range(400, 410)]
    docs = spark.createDataFrame(clean + junk, DDL)
    trusted = docs.where("doc_id < 350").select("doc_id")
    kept = {i for i, r in by_id(quality_model.judge_quality(docs, trusted)).items() if r["kept"]}
    assert kept == set(range(300, 380))
    assert quality_model.judge_quality(odd_docs, trusted).count() == odd_docs.count()


# ---- personal data ---------------------------------------------------------

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple]:
    out = []
    for kind, pattern in BASE_PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            fits = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                    "card": 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                    "phone": 9 <= len(digits) <= 15}[kind]
            if fits:
                out.append((kind, *m.span()))
    return out


def test_base_spans_equal_the_patterns():
    rng = random.Random(5)
    pieces = ["a", "b.c", "@", ".", "-", "_", " ", "1", "25", "256", "+", "(", "4111111111111111",
              "x@y.zz", "10.0.0.1", "+1 (555) 010-9999", "é"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=12))
        assert personal_data.base_spans(text) == plain_spans(text), text


def test_words_that_give_a_value_away_are_added(spark):
    mail = "quill@example.org"
    near = [(i, f"{prose(i, 20)} write to Zanzibar Quillon at {mail} {prose(i + 50, 20)}", "", "", 0, "")
            for i in range(5)]
    others = [(i, f"{prose(i)} write to", "", "", 0, "") for i in range(10, 60)]
    docs = spark.createDataFrame(near + others, DDL)
    found = personal_data.personal_data(docs)
    for i, row in by_id(found).items():
        text = dict((d[0], d[1]) for d in near + others)[i]
        added = {text[s["start"]:s["end"]] for s in row["added"]}
        assert added >= {"Zanzibar", "Quillon"} if i < 5 else not added
        assert "write" not in added
    cleaned = by_id(personal_data.sanitise(docs, found))
    assert "[email]" in cleaned[0]["text"] and "Zanzibar" not in cleaned[0]["text"]
    assert cleaned[10]["text"] == others[0][1]


def added_words(spark, texts: list[str]) -> dict:
    """The words added in each text, among many texts without personal data."""
    texts = texts + [prose(i, 10) for i in range(1500)]
    docs = spark.createDataFrame(rows(texts), DDL)
    return {i: [texts[i][s["start"]:s["end"]] for s in r["added"]]
            for i, r in by_id(personal_data.personal_data(docs)).items() if r["added"]}


def test_documents_without_or_with_shared_ids_are_cleaned(spark):
    # The addresses are made up for the test.
    texts = [(None, "write to ana@example.org today"), (1, "ask bo@example.org"),
             (1, "no address here, but cy@example.org"), (2, "nothing"), (None, None)]
    docs = spark.createDataFrame([(*t, "clash", "clash") for t in texts],
                                 "doc_id bigint, text string, _spans string, spans string")
    cleaned = personal_data.sanitise(docs, personal_data.personal_data(docs))
    assert cleaned.schema == docs.schema
    rows = cleaned.collect()
    assert len(rows) == len(texts) and {r["_spans"] for r in rows} == {"clash"}
    assert not any("@" in (r["text"] or "") for r in rows)
    assert sum("[email]" in (r["text"] or "") for r in rows) == 3


def test_a_name_beside_a_number_in_one_document_is_added(spark):
    # Names and numbers are made up for the test.
    texts = [f"{prose(1, 9)} Quillon +1 (555) 010-9999 {prose(2, 9)}",
             *[f"{prose(i, 9)} Zanzibar {i}@example.org {prose(i + 9, 9)}" for i in (3, 4)]]
    assert added_words(spark, texts) == {0: ["Quillon"], 1: ["Zanzibar"], 2: ["Zanzibar"]}


def test_a_revealing_name_is_added_wherever_it_stands(spark):
    # Names and numbers are made up for the test.
    texts = [*[f"{prose(i, 9)} Quillon +1 (555) 010-9999 {prose(i + 9, 20)} Quillon" for i in range(3)],
             f"{prose(50, 9)} quillon {prose(51, 9)}"]
    assert added_words(spark, texts) == {**{i: ["Quillon"] * 2 for i in range(3)}, 3: ["quillon"]}


# ---- mixing ----------------------------------------------------------------

def test_mix_meets_its_targets_and_repeats_itself(spark):
    sizes = {"a": 400, "b": 1500, "c": 900, None: 30}
    docs = spark.createDataFrame(
        [(i, prose(i, 5 + i % 40), "", s, 0, "") for i, s in enumerate(
            s for s, n in sizes.items() for _ in range(n))], DDL)
    queue = mixing.fair_queue(docs)
    rows_ = queue.collect()
    taken, target, size = Counter(), {}, Counter()
    for r in rows_:
        taken[r["source"]] += r["size"] * r["copies"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for source in sizes:
        assert target[source] <= 3 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 90
    # Water-filling by repeated sharing of what capped sources leave.
    weights, capped = {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while True:
        free = {s: w for s, w in weights.items() if s not in capped}
        level = (sum(size.values()) - sum(capped.values())) / sum(free.values())
        over = {s: 3 * size[s] for s, w in free.items() if level * w > 3 * size[s]}
        if not over:
            break
        capped |= over
    assert all(target[s] == pytest.approx(capped.get(s, level * weights[s])) for s in sizes)
    again = {(r["doc_id"], r["copies"]) for r in mixing.fair_queue(docs.repartition(7)).collect()}
    assert again == {(r["doc_id"], r["copies"]) for r in rows_}
    assert mixing.mix(docs).count() == sum(r["copies"] for r in rows_)


def test_mix_of_odd_and_empty_tables(odd_docs, empty_docs):
    assert mixing.fair_queue(odd_docs).count() == odd_docs.count()
    assert mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix(empty_docs).count() == 0


# ---- near duplicates -------------------------------------------------------

def plain_components(texts: dict) -> dict:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(
            {c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in texts}
    pairs = [(a, b) for a in texts for b in texts if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in texts}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(9)
    texts = dict(enumerate(t for t in ODD_TEXTS if len(t or "") < 10_000))
    for i in range(100, 240):
        words = prose(i // 20, 120).split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts[i] = " ".join(words)
    texts |= {300: "A b C", 301: "a  B\nc", 302: "a b"}
    docs = spark.createDataFrame([(i, t, "", "", 0, "") for i, t in texts.items()], DDL)
    got = {i: (r["n_shingles"], r["component_id"])
           for i, r in by_id(near_duplicates.near_duplicates(docs)).items()}
    expected = plain_components(texts)
    assert got == expected
    kept = {r["doc_id"] for r in near_duplicates.drop_near_duplicates(docs).collect()}
    assert kept == {i for i, (_, label) in expected.items() if i == label}


def test_near_copies_are_found_among_texts_with_one_long_preamble(spark):
    # All texts share 400 words, too few to be near copies; only the two of each pair are.
    texts = {i: " ".join([prose(0, 400), prose(1000 + i // 2, 6), prose(i + 1, 35)]) for i in range(80)}
    docs = spark.createDataFrame([(i, t, "", "", 0, "") for i, t in texts.items()], DDL)
    got = {i: r["component_id"] for i, r in by_id(near_duplicates.near_duplicates(docs)).items()}
    expected = {i: label for i, (_, label) in plain_components(texts).items()}
    assert got == expected == {i: i - i % 2 for i in texts}


def test_pages_of_one_template_give_no_pairs_to_compare(spark):
    # Nine tenths of each page are the template's shingles, too few to be near copies.
    template = np.arange(900, dtype=np.uint64) << np.uint64(40)
    own = np.random.default_rng(3).integers(1 << 62, 1 << 63, (300, 100), dtype=np.uint64)
    pages = [(i, i, np.sort(np.concatenate([template, o])).tobytes()) for i, o in enumerate(own)]
    sets = spark.createDataFrame(pages, "id bigint, component bigint, shingles binary")
    assert near_duplicates.pairs_across(sets).count() == 0


def test_of_equal_rows_one_is_kept(spark):
    texts = [(7, prose(1)), (7, prose(1)), (None, prose(1)), (None, prose(2)), (None, prose(2)),
             (8, prose(3)), (8, prose(4)), (None, None), (None, None), (9, "")]
    docs = spark.createDataFrame([(*t, "clash") for t in texts], "doc_id bigint, text string, _key string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert (sorted(map(tuple, kept.collect()), key=str)
            == sorted([(*texts[i], "clash") for i in (0, 3, 5, 6, 7, 8, 9)], key=str))


def test_near_duplicates_of_an_empty_table(empty_docs):
    assert near_duplicates.near_duplicates(empty_docs).count() == 0


# ---- repetition ------------------------------------------------------------

def test_repetition_measures_equal_plain_counts(odd_docs):
    for row in repetition.repetition_rules(odd_docs.where("length(text) < 10000 OR text IS NULL")
                                           .dropDuplicates(["doc_id"])).collect():
        text = dict(enumerate(ODD_TEXTS)).get(row["doc_id"], prose(3) if row["doc_id"] == 100 else None) or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
    text = f"{prose(5, 12)}\n{prose(6, 7)} #$\n{prose(5, 12)}\n \n \n"
    words = text.split()
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1
              for k in range(i, i + 5)}
    measured = repetition.measure(text.encode())
    assert measured[2:5] == (2, 1, len(inside)) and measured[7:] == (True, False)
    assert repetition.measure(prose(8).encode())[7:] == (False, True)


# ---- fixity ----------------------------------------------------------------

def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.createDataFrame(
        [(i, f"http://host/{i}", prose(i, 200), "x") for i in range(350)] + [(None, None, None, "x")],
        "page_id bigint, url string, html string, length string")
    whole = fixity.archive_pages(pages).cache()
    assert fixity.audit(whole, whole).count() == 0
    damaged = spark.createDataFrame(
        [r if r["page_id"] != 7 else (*r[:4], bytearray(b"?" + r["record"][1:]))
         for r in whole.collect() if r["page_id"] not in (120, 349)], whole.schema)
    found = {(r["page_id"], r["status"]) for r in fixity.audit(whole, damaged).collect()}
    assert found == {(7, "changed"), (120, "missing"), (349, "missing")}
    found = {(r["page_id"], r["status"]) for r in fixity.audit(damaged, whole).collect()}
    assert found == {(7, "changed"), (120, "extra"), (349, "extra")}


# ---- decontamination -------------------------------------------------------

@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_passages_equal_brute_force(spark, odd_docs, block_bytes):
    items = [(1, prose(70, 25)), (2, prose(71, 4)), (10, prose(72, 12)), (3, None), (4, "  "),
             (None, prose(73, 10)), (1, prose(70, 25))]
    hit = " -- ".join(prose(70, 25).upper().split()[3:17])
    texts = [f"Éa {prose(80)}. {hit}! {prose(81)}", f"{prose(82)} {prose(71, 4)}", prose(73, 10),
             prose(72, 9), prose(83), None]
    docs = spark.createDataFrame([(500 + i, t, "", "", 0, "") for i, t in enumerate(texts)], DDL)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = by_id(decontamination.find_passages(docs, benchmark, block_bytes=block_bytes))
    split = lambda t: re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", (t or "").translate(
        {c: c + 32 for c in range(65, 91)}))
    for i, text in enumerate(texts):
        words, marked, ids = split(text), set(), set()
        for item_id, item in items:
            parts = split(item)
            for k in range(max(1, len(parts) - 9) if parts else 0):
                window = parts[k:k + 10]
                for at in range(len(words)):
                    if words[at:at + len(window)] == window:
                        marked |= set(range(at, at + len(window)))
                        ids |= {item_id} - {None}
        row = got[500 + i]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(words), len(marked), sorted(ids))
    start, end = got[500]["passages"][0]
    assert texts[0][start:end] == hit
    clean = {r["doc_id"] for r in decontamination.drop_contaminated(docs, benchmark, block_bytes=block_bytes).collect()}
    assert clean == {503, 504, 505}
    assert decontamination.drop_contaminated(odd_docs, benchmark).count() == odd_docs.count()


# ---- toxicity --------------------------------------------------------------

def test_toxicity_learns_from_document_labels(spark, odd_docs):
    def made_up(i):  # invented insults stand in for real ones
        text = [prose(i * 7 + k, 9) for k in range(12)]
        if i % 3 == 0:
            text[i % 12] += random.Random(i).choice([" grubwit", " snotfink", " mudbrain"])
        return ". ".join(text)

    docs = spark.createDataFrame([(i, made_up(i), "", "", 0, "") for i in range(600)], DDL)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(None, 1), (601, None)],
                                   "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    scored = toxicity.score_documents(docs, model).collect()
    held = [r for r in scored if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    right = sum((r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in held)
    assert len(held) > 80 and right >= 0.97 * len(held)
    located = [r["toxic_sentences"] == [r["doc_id"] % 12] for r in held if r["doc_id"] % 3 == 0]
    assert sum(located) >= 0.9 * len(located)
    odd = by_id(toxicity.score_documents(odd_docs, model))
    assert odd[0]["score"] == odd[1]["score"] == 0
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert toxicity.train(docs, labels.where("toxic = 0")).weights == {}


# ---- licences --------------------------------------------------------------

def test_licenses_equal_a_plain_dice_scan(spark, odd_docs):
    """Every passage of a template's length is compared, at every word of the text."""
    texts = ["Released under the MIT License.", "RELEASED under the MIT License!!",
             f"{prose(3, 40)}\nThis work is licensed under the GNU General Public\nLicense, version 3. {prose(4)}",
             "Text by the staff for the town archive. Licensed under CC BY 4.0.", "MIT", prose(5, 300),
             "Licensed under the Apache License, Version 2.0 and other terms we made up for this one",
             licenses.TEMPLATES["MIT"][2].replace("Software", "Program", 1) + " " + prose(6),
             "under CC BY 4.0. " + "Licensed under CC BY-SA 4.0. Released under the MIT License. " * 3,
             f"This program is licensed under the GNU General Public License, version 2. {prose(7)}"]
    docs = spark.createDataFrame([(i, t, "", "", 0, "") for i, t in enumerate(texts)], DDL)
    got = by_id(licenses.scan_licenses(docs))
    for i, text in enumerate(texts):
        pairs, near = licenses.template_pairs(text), set()
        for name, template in ((n, licenses.template_pairs(t))
                               for n, ts in licenses.TEMPLATES.items() for t in ts):
            for start in range(len(pairs)):
                a, b = set(template), set(pairs[start:start + len(template)])
                dice = 2 * len(a & b) / (len(a) + len(b))
                if dice >= licenses.THRESHOLD:
                    near.add((-dice, name, start + 1, len(template) + 1))
        best = []
        for match in sorted(near):
            if all(match[2] + match[3] <= m[2] or m[2] + m[3] <= match[2] for m in best):
                best.append(match)
        found = [(-m.dice, m.license, m.word, m.words) for m in got[i]["matches"]]
        assert sorted(found) == [(pytest.approx(d), *rest) for d, *rest in sorted(best)], text
    assert [len(got[i]["matches"]) for i in range(len(texts))] == [1, 1, 1, 1, 0, 0, 1, 1, 6, 1]
    assert licenses.scan_licenses(odd_docs).where("size(licenses) > 0").count() == 0


# ---- all queries on the odd tables -----------------------------------------

@pytest.mark.parametrize("run", [
    token_codes.run_token_store, quality_model.run_quality_model, personal_data.run_personal_data,
    mixing.run_fair_mix, near_duplicates.run_near_duplicates, repetition.run_repetition_rules,
    decontamination.run_benchmark_hits, toxicity.run_toxicity_scores, licenses.run_license_scan])
def test_one_row_per_document_on_odd_tables(spark, odd, run):
    documents = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    result = run(spark, odd)
    assert result.count() == documents.count()
    if "base_sha256" in result.columns:
        empty = hashlib.sha256(b"").hexdigest()
        assert result.where("n_email + n_ip + n_card + n_phone = 0").select(
            "base_sha256").distinct().collect()[0][0] == empty
