"""Personal data and the words that give it away.

First, four kinds of personal data are found by their form: e-mail addresses,
IP addresses, card numbers and phone numbers. Removing them is not always
enough: a rare name beside a phone number may identify its owner as well. How
much a word tells is estimated from the corpus: of all documents that hold the
word, how many hold the protected value near it? The pointwise mutual
information of word and value, divided by the information content of the
value, is 1 when the word occurs only together with it and about 0 when the
two are independent. Words above ``DISCLOSURE`` are added to the spans to be
cleaned, wherever they stand: a name tells as much further on, or in another
document.

Most values stand in one or two documents, so rare words count too. One
imagined document, in which the word has the value only by chance, is added to
each estimate: the fewer documents there are, the closer their word must be to
the value. A person with several addresses or numbers is found by what these have
in common: the mail domain, network or first digits, and the kind of value.

Word counts cover all documents. Only words that stand beside some protected
value are counted; a filter of fixed size tells the workers which may be.

Defined results: a NULL or empty text has no spans. Spans are in code points,
end exclusive. Repeated rows each get their own result. Other columns are
ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_table
from .common import FILTER_BITS, free_name, key_filter, read_table, text_bytes

KINDS = ("email", "ip", "card", "phone")
DISCLOSURE = 0.9
NEAR_WORDS = 8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")
_NOT_DIGITS = re.compile(r"[^0-9]")

_SPAN = "struct<kind:string,start:int,end:int>"
_CONTEXT = "struct<entity:bigint,term:bigint>"


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of an address: local part, @, and a domain with a dot.

    Starting from each @ keeps the time linear in long runs of letters.
    """
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = max(at + 1, done)


def find_ips(text: str) -> Iterator[tuple[int, int]]:
    """Four numbers joined by dots, none above 255; a longer run is taken four at a time."""
    for run in _DOTTED.finditer(text):
        at = run.start()
        parts = run.group().split(".")
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield at, end
            at = end + 1


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m.group())
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield m.span()


def find_phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", m.group())) <= 15:
            yield m.span()


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data found by form: kind, start, end, by kind and then start."""
    finders = (find_emails, find_ips, find_cards, find_phones)
    return [(kind, *span) for kind, find in zip(KINDS, finders) for span in find(text)]


def term_key(word: str) -> int:
    """A signed 64-bit number for a word, whatever its case."""
    return int(np.uint64(xxhash.xxh64_intdigest(word.lower())).astype(np.int64))


def entities(kind: str, value: str) -> list[int]:
    """What a word near ``value`` may reveal: the value, a wider group of such values, its kind."""
    if kind in ("email", "ip"):
        value = value.lower()
        wider = value.split("@")[-1] if kind == "email" else ".".join(value.split(".")[:2])
    else:
        value = _NOT_DIGITS.sub("", value)
        # Card numbers begin with their issuer, phone numbers with country and area.
        wider = value[:6 if kind == "card" else 5]
    return [term_key(f"{kind}:{value}"), term_key(f"{kind} group:{wider}"), term_key(kind)]


def near_terms(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """The words around each span, with the entities they may reveal."""
    out = []
    for kind, start, end in spans:
        known = entities(kind, text[start:end])
        # A word and what parts it from the next rarely take more than 25 characters.
        reach = 25 * NEAR_WORDS
        left = list(_WORD.finditer(text, max(0, start - reach), start))[-NEAR_WORDS:]
        right = list(_WORD.finditer(text, end, end + reach))[:NEAR_WORDS]
        out += [{"entity": entity, "term": term_key(m.group())}
                for m in left + right
                if not any(a < m.end() and m.start() < b for _, a, b in spans)
                for entity in known]
    return out


def find_base(documents: DataFrame) -> DataFrame:
    """Base spans of every document and the words near them."""

    def find_batches(batches: Iterator[pa.RecordBatch]):
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        context = pa.struct([("entity", pa.int64()), ("term", pa.int64())])
        for batch in batches:
            texts = [t.decode() for t in text_bytes(batch)]
            spans = [base_spans(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"),
                 pa.array([[dict(zip(("kind", "start", "end"), s)) for s in found]
                           for found in spans], pa.list_(span)),
                 pa.array([near_terms(t, found) if found else [] for t, found in zip(texts, spans)],
                          pa.list_(context))],
                names=["doc_id", "text_key", "base", "near"])

    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        find_batches, f"doc_id bigint, text_key bigint, base array<{_SPAN}>, near array<{_CONTEXT}>")


class _Keys(dict):
    """The key of each word, or None if the filter rules it out."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __missing__(self, word: str) -> int | None:
        key = term_key(word)
        place = key % FILTER_BITS
        self[word] = key = key if self.bits[place >> 3] >> (place & 7) & 1 else None
        return key


def count_documents(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many documents each of ``terms`` occurs, over the whole corpus."""
    sent = documents.sparkSession.sparkContext.broadcast(key_filter(terms))

    def count_batches(batches: Iterator[pa.RecordBatch]):
        keys, counts = _Keys(sent.value), Counter()

        def flush():
            out = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())],
                names=["term", "documents"])
            counts.clear()
            keys.clear()
            return out

        for batch in batches:
            for text in text_bytes(batch):
                counts.update({*map(keys.__getitem__, set(_WORD.findall(text.decode())))} - {None})
                if len(keys) > 1_000_000:
                    yield flush()
        yield flush()

    counted = documents.select("text").mapInArrow(count_batches, "term bigint, documents bigint")
    return counted.groupBy("term").agg(F.sum("documents").alias("term_documents"))


def revealing_terms(documents: DataFrame, found: DataFrame,
                    disclosure: float = DISCLOSURE) -> DataFrame:
    """The words that disclose some entity."""
    near = found.select(F.explode(F.array_distinct("near")).alias("n"))
    together = work_table(
        near.groupBy("n.entity", "n.term").agg(F.count(F.lit(1)).alias("together")), "together")
    holders = (found.select(F.explode(F.array_distinct(F.transform(
        "near", lambda n: n["entity"]))).alias("entity"))
        .groupBy("entity").agg(F.count(F.lit(1)).alias("entity_documents")))
    counts = count_documents(documents, together.select("term").distinct())
    chance = F.col("entity_documents") / F.lit(float(max(found.count(), 1)))
    content = -F.log(chance)
    shared = content + F.log((F.col("together") + chance) / (F.col("term_documents") + 1))
    return (together.join(holders, "entity").join(counts, "term")
            .where((content > 0) & (shared >= content * disclosure)).select("term").distinct())


def find_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place where one of ``terms`` stands outside the base spans."""
    sent = documents.sparkSession.sparkContext.broadcast(key_filter(terms))

    def find_batches(batches: Iterator[pa.RecordBatch]):
        keys = _Keys(sent.value)
        for batch in batches:
            out = []
            for doc_id, text_key, text in zip(batch.column("doc_id").to_pylist(),
                                              batch.column("text_key").to_pylist(), text_bytes(batch)):
                text = text.decode()
                if not any(keys[w] is not None for w in set(_WORD.findall(text))):
                    continue
                spans = base_spans(text)
                out += [(doc_id, text_key, keys[m.group()], *m.span()) for m in _WORD.finditer(text)
                        if keys[m.group()] is not None
                        and not any(a < m.end() and m.start() < b for _, a, b in spans)]
            if len(keys) > 1_000_000:
                keys.clear()
            columns = zip(*out) if out else [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "text_key", "term", "start", "end"])

    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        find_batches, "doc_id bigint, text_key bigint, term bigint, start int, end int").join(
        terms, "term", "left_semi")


def personal_data(documents: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Per document: ``base`` spans found by form and ``added`` spans of revealing words.

    ``text_key`` tells the texts apart when rows share an id or have none.
    """
    found = work_table(find_base(documents), "personal")
    revealing = work_table(revealing_terms(documents, found, disclosure), "revealing")
    added = (find_terms(documents, revealing)
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
             .agg(F.sort_array(F.collect_set(F.struct(
                 F.lit("term").alias("kind"), "start", "end"))).alias("added")))
    same = (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    none = F.array().cast(f"array<{_SPAN}>")
    return found.join(added, same, "left").select(
        "doc_id", "text_key", "base", F.coalesce("added", none).alias("added"))


def sanitise(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """The documents with base spans generalised to their kind and revealing words removed.

    ``spans`` is what :func:`personal_data` found in them. Spans belong to a text, not
    to an id, so documents without id or with a shared one are cleaned like others.
    """
    both = spans.where("size(base) + size(added) > 0").groupBy("text_key").agg(
        F.first(F.concat("base", "added")).alias("spans"))
    columns, held = documents.columns, free_name(documents, "_spans")
    joined = documents.join(both, F.xxhash64(documents["text"]) == both["text_key"], "left").select(
        *[documents[c] for c in columns], both["spans"].alias(held))

    def clean_batches(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column(held).to_pylist()):
                if spans:
                    texts[i] = replace_spans(texts[i], [tuple(s.values()) for s in spans])
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns],
                names=columns)

    return joined.mapInArrow(clean_batches, documents.schema)


def replace_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets, or by nothing for a word."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], "" if kind == "term" else f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_personal_data(spark: SparkSession, base: str) -> DataFrame:
    found = personal_data(read_table(spark, base, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", "added")).alias("spans"))
