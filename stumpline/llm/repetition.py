"""Quality rules on repetition: how much of a text lies in repeated n-grams and lines.

Words are hashed once per text; the hash of an n-gram is a rolling combination
of its words' hashes, computed for a whole text at a time in numpy. For every
n-gram length, each character inside an n-gram that occurs more than once is
counted once, however many repeated n-grams cover it. The same is done for
repeated lines. A text fails when one of these shares is above its limit.

Defined results: a NULL or empty text has zero words and fails for being too
short. Repeated rows each get their own result. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .common import read_table, text_bytes

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_WORDS_PERCENT = 20
# Largest share of the characters in words that may lie in repeated n-grams, by n.
MAX_NGRAM_SHARE = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
# Largest share of the characters in words that may lie in lines equal to an earlier line.
MAX_LINE_SHARE = 0.30

SYMBOLS = b"#*$%&|<>"
_SPACE = b"\t\n\v\f\r "
# Deleting white space and UTF-8 continuation bytes leaves one byte per character in words.
_NOT_COUNTED = _SPACE + bytes(range(0x80, 0xC0))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
          "n_dup_lines bigint, n_repeat_words bigint, ngram_shares array<double>, "
          "line_share double, base_failed boolean, kept boolean")


def repeated_words(words: np.ndarray, lengths: tuple[int, ...]) -> dict[int, np.ndarray]:
    """For each n: which words lie in an n-gram that occurs more than once.

    ``words`` holds one 64-bit hash per word. The hash of an n-gram is that of
    its first n-1 words, multiplied, plus the next word's.
    """
    marks = {}
    rolling = words.copy()
    for n in range(1, max(lengths) + 1):
        if n > 1:
            if len(words) < n:
                rolling = rolling[:0]
            else:
                rolling = rolling[:-1] * _MULTIPLIER + words[n - 1:]
                rolling ^= rolling >> np.uint64(29)
        if n in lengths:
            edges = np.zeros(len(words) + 1, np.int32)
            order = np.argsort(rolling)
            ordered = rolling[order]
            same = ordered[1:] == ordered[:-1]
            twice = np.zeros(len(ordered), bool)
            twice[1:] |= same
            twice[:-1] |= same
            starts = order[twice]
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + n, -1)
            marks[n] = np.cumsum(edges[:-1]) > 0
    return marks


def measure(text: bytes) -> tuple:
    """All measures of one text, in the order of SCHEMA after doc_id."""
    words = text.split()
    word_chars = len(text.translate(None, _NOT_COUNTED))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = Counter(line for line in text.split(b"\n") if line and not line.isspace())
    repeats = {line: n - 1 for line, n in lines.items() if n > 1}
    line_chars = sum(n * len(line.translate(None, _NOT_COUNTED)) for line, n in repeats.items())
    line_share = line_chars / word_chars if word_chars else 0.0
    lengths = (REPEAT_WINDOW, *(n for n in MAX_NGRAM_SHARE if n != REPEAT_WINDOW))
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    marks = repeated_words(hashes, lengths)
    n_repeat = int(marks[REPEAT_WINDOW].sum())
    shares = [0.0] * len(MAX_NGRAM_SHARE)
    if n_repeat:
        chars = np.fromiter((len(w.translate(None, _NOT_COUNTED)) for w in words), np.int64,
                            len(words))
        shares = [float(chars[marks[n]].sum() / word_chars) for n in MAX_NGRAM_SHARE]
    failed = (len(words) < MIN_WORDS
              or 100 * n_repeat > MAX_REPEAT_WORDS_PERCENT * len(words))
    kept = not failed and line_share <= MAX_LINE_SHARE and all(
        share <= limit for share, limit in zip(shares, MAX_NGRAM_SHARE.values()))
    return (len(words), word_chars, n_symbols, sum(repeats.values()), n_repeat, shares,
            line_share, failed, kept)


def repetition_rules(documents: DataFrame) -> DataFrame:
    """Repetition measures and the verdict ``kept`` for every document, in one scan."""

    def measure_batches(batches: Iterator[pa.RecordBatch]):
        types = [pa.int64()] * 5 + [pa.list_(pa.float64()), pa.float64(), pa.bool_(), pa.bool_()]
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        for batch in batches:
            columns = list(zip(*map(measure, text_bytes(batch)))) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=names)

    return documents.select("doc_id", "text").mapInArrow(measure_batches, SCHEMA)


def run_repetition_rules(spark: SparkSession, base: str) -> DataFrame:
    return repetition_rules(read_table(spark, base, "documents"))
