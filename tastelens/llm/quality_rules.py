"""Line-first quality rules.

Each line is judged on its own: a line of symbols, shouting, separators or known page
boilerplate is removed. A document is then rejected when it fails the base rules (too
few words, or too many words in repeated passages) or when removed lines held too large
a share of its words. Long pages with a few bad lines thus survive, cleaned.

A mark at the start of a heading, list item or quotation and an ``&`` that joins words are
writing and not symbols.

Null and empty texts have no words and are rejected. Lines without a word are neither
counted nor removed. Extra columns of the input do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import map_arrow, windows

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_REMOVED_PERCENT = 30
REPEAT_WINDOW = 8

# Phrases of page furniture; a short line that holds one is removed.
BOILERPLATE = (
    "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "enable javascript", "subscribe to our newsletter", "sign up for our", "click here",
    "read more", "share on facebook", "share on twitter", "skip to content", "back to top",
    "log in to", "add to cart",
)
BOILERPLATE_WORDS = 20

SYMBOLS = "#*$%&|<>"
SEPARATORS = "|>/»›·•"
#: Full stops, commas and the like, also those of Indic, Arabic and Ethiopic scripts.
MARKS = ".!?…,;:。！？、，।॥،؛؟۔።፣"
_LEADING = re.compile(r"\s*(?:#{1,6}|[-*>•·])\s+(?=\w)")
_JOINING = re.compile(r"(?<=\w)&(?=\w)|(?<=\w )&(?= \w)")
_FURNITURE = re.compile("|".join(map(re.escape, BOILERPLATE)), re.IGNORECASE)

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, n_removed_lines long, n_removed_words long, "
            "base_failed boolean, kept boolean")


def count_of(characters: str, text: str) -> int:
    """How many characters of ``text`` are among ``characters``."""
    return sum(map(text.count, characters))


def line_fault(line: str, n_words: int) -> str | None:
    """The rule that a line of ``n_words`` words breaks, or None."""
    mark = _LEADING.match(line)
    line = line[mark.end():] if mark else line
    if (8 * count_of(SEPARATORS, line) > n_words
            and 8 * sum(w in SEPARATORS for w in line.split()) > n_words):
        return "navigation"
    if n_words <= BOILERPLATE_WORDS and _FURNITURE.search(line):
        return "boilerplate"
    if (count_of(SYMBOLS, line) * 5 > n_words
            and count_of(SYMBOLS, _JOINING.sub("", line)) * 5 > n_words):
        return "symbols"
    if n_words >= 5 and (line.count("!") * 3 > n_words or line.isupper()):
        return "shouting"
    if n_words >= 40 and count_of(MARKS, line) * 100 < n_words:
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of eight words that occur at least twice in the list."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    places = dict(zip(words, range(len(words)), strict=True))
    ids = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
    hashes = np.sort(windows(ids.astype(np.uint64), REPEAT_WINDOW))
    if not (hashes[1:] == hashes[:-1]).any():
        return 0
    for step in (1, 2, 4):  # a run of twice the length is a pair of runs, so this is exact
        ids = pd.factorize(ids[:-step] * len(words) + ids[step:])[0]
    again = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def judge(text: str | None) -> tuple:
    """The measures of one text, in the order of ``MEASURES``, and its cleaned text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # on ASCII white space alone
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    seen: set[str] = set()
    kept, copies, removed, lost = [], 0, 0, 0
    for line in text.split("\n"):
        n = len(line.encode("utf-8", "surrogatepass").split())
        if n:
            copies += line in seen
            seen.add(line)
            if line_fault(line, n):
                removed += 1
                lost += n
                continue
        kept.append(line)
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    passed = not failed and 100 * lost <= MAX_REMOVED_PERCENT * len(words)
    return (len(words), word_chars, count_of(SYMBOLS, text), copies, repeats, removed, lost,
            failed, passed, "\n".join(kept) if removed else text)


def measure_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measures, the verdict ``kept`` and ``clean_text``."""
    names = [x.split()[0] for x in MEASURES.split(", ")] + ["clean_text"]
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = [judge(t) for t in batch.column(1).to_pylist()]
        yield {"id": batch.column(0)} | dict(zip(names, zip(*rows), strict=True) if rows
                                             else {n: [] for n in names})

    out = map_arrow(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")),
                    f"id {kind}, {MEASURES}, clean_text string", run)
    return out.withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, text_col: str = "text", size_col: str = "n_chars") -> DataFrame:
    """The documents that pass, without their failing lines, in the columns of ``docs``.

    ``size_col``, where the table has it, gets the length of a changed text.
    """
    names = docs.columns

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = [judge(t) for t in batch.column(names.index(text_col)).to_pylist()]
        keep = [r[-2] for r in rows]
        part = batch.filter(pa.array(keep, pa.bool_()))
        columns = dict(zip(names, part.columns, strict=True))
        old = columns[text_col].to_pylist()
        new = [r[-1] for r in rows if r[-2]]
        columns[text_col] = new
        if size_col in columns:
            columns[size_col] = [s if a == b else len(b) for s, a, b in
                                 zip(columns[size_col].to_pylist(), old, new, strict=True)]
        yield columns

    return map_arrow(docs, docs.schema, run)
