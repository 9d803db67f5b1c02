"""Benchmark passages inside training documents.

A window is a run of words of a benchmark item; an item shorter than a window is one
window. A document holds a window if all its words stand there in a row. Such a document
must hold the window's rarest word, so only places of those words are looked at (the
needed prefix when words are ordered by rarity is one word for full containment). There,
the word's position in the window and the window's length bound the only possible place,
and the words are compared one by one.

Words are lower-cased A-Z, digits and non-ASCII characters. How rare a word is comes from
counts over all documents. The benchmark is taken in blocks of bounded size, each of which
is sent to all tasks; there is no limit on the number of blocks.

Null texts have no words: such documents have no hits and such items no windows. Repeated
items all count. Without items, no document is contaminated. If the benchmark needs
several blocks, document rows with equal ids become one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import blocks, free_name, hashed_words, map_arrow

WINDOW_WORDS = 13
#: A document is contaminated if at least this share of its words is hit.
HIT_SHARE_PERCENT = 5
BLOCK_CHARACTERS = 20_000_000


class Members:
    """Fast test of which 64-bit values of an array belong to a set."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.bits = np.zeros(1 << 20, bool)
        self.bits[self._slot(self.values)] = True

    def _slot(self, values: np.ndarray) -> np.ndarray:
        return (values & np.uint64((1 << 20) - 1)).astype(np.int64)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``values`` that hold a member, and which member it is."""
        places = np.flatnonzero(self.bits[self._slot(values)])
        which = np.searchsorted(self.values, values[places])
        which[which == len(self.values)] = 0
        true = self.values[which] == values[places] if len(self.values) else np.zeros(0, bool)
        return places[true], which[true]


def count_words(docs: DataFrame, text_col: str, members: Broadcast) -> dict[int, int]:
    """How often each of the given words occurs in all documents."""
    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch.column(0).to_pylist()
        counts = np.zeros(len(members.value.values), np.int64)
        for a, b in blocks(texts):
            words, _ = hashed_words(texts[a:b], fold=False)
            counts += np.bincount(members.value.find(words)[1], minlength=len(counts))
        found = np.flatnonzero(counts)
        yield {"word": members.value.values[found].view(np.int64), "n": counts[found]}

    rows = (map_arrow(docs.select(docs[text_col].alias("text")), "word long, n long", run)
            .groupBy("word").agg(F.sum("n").alias("n")).toArrow())
    words = rows.column("word").to_numpy().view(np.uint64)
    return dict(zip(words.tolist(), rows.column("n").to_pylist(), strict=True))


def index_windows(items: list[tuple[str, np.ndarray]], counts: dict[int, int],
                  size: int) -> tuple[Members, dict, dict]:
    """The rarest words of all windows, where they stand in them, and each window's items."""
    offsets: dict[int, set] = {}
    holders: dict[bytes, set] = {}
    for item_id, words in items:
        length = min(size, len(words))
        rarity = [(counts.get(w, 0), w) for w in words.tolist()]
        for start in range(len(words) - length + 1) if length else ():
            at = min(range(start, start + length), key=rarity.__getitem__)
            offsets.setdefault(rarity[at][1], set()).add((at - start, length))
            holders.setdefault(words[start:start + length].tobytes(), set()).add(item_id)
    return Members(np.array(list(offsets), np.uint64)), offsets, holders


def _search(docs: DataFrame, index: Broadcast) -> DataFrame:
    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        rare, offsets, holders = index.value
        texts = batch.column(1).to_pylist()
        sizes, hits, items = [], [], []
        for a, b in blocks(texts):
            words, begins = hashed_words(texts[a:b], fold=False)
            places, which = rare.find(words)
            bounds = np.searchsorted(places, begins)
            for i in range(b - a):
                begin, end = begins[i], begins[i + 1]
                hit, found = np.zeros(end - begin, bool), set()
                for place, word in zip(places[bounds[i]:bounds[i + 1]].tolist(),
                                       rare.values[which[bounds[i]:bounds[i + 1]]].tolist(),
                                       strict=True):
                    for offset, length in offsets[word]:
                        start = place - offset
                        if start < begin or start + length > end:
                            continue
                        if held := holders.get(words[start:start + length].tobytes()):
                            hit[start - begin:start - begin + length] = True
                            found |= held
                sizes.append(end - begin)
                hits.append(np.flatnonzero(hit))
                items.append(sorted(found))
        yield {"id": batch.column(0), "n_words": sizes, "hits": hits, "items": items}

    kind = docs.schema["id"].dataType.simpleString()
    return map_arrow(docs, f"id {kind}, n_words long, hits array<int>, items array<string>", run)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window: int = WINDOW_WORDS,
                       block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit``, the ``items`` found and ``contaminated``."""
    docs = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    items = benchmark.select(benchmark[item_col].cast("string").alias("item"),
                             benchmark[item_text_col].alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = total // block_characters + 1
    context, parts = docs.sparkSession.sparkContext, []
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == k).toArrow()
        texts = block.column("text").to_pylist()
        words, begins = hashed_words(texts, fold=False)
        split = [(i or "", words[a:b]) for i, a, b in
                 zip(block.column("item").to_pylist(), begins[:-1], begins[1:], strict=True)]
        counts = count_words(docs, "text", context.broadcast(Members(words))) if len(words) else {}
        parts.append(_search(docs, context.broadcast(index_windows(split, counts, window))))
    found = parts[0]
    if n_blocks > 1:
        for part in parts[1:]:
            found = found.unionAll(part)
        found = found.groupBy("id").agg(
            F.max("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"),
        F.array_sort("items").alias("items"),
        ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * HIT_SHARE_PERCENT)).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones. A null id cannot be contaminated."""
    bad = find_contamination(docs, benchmark, id_col, text_col).where("contaminated")
    name = free_name(docs, "contaminated_id")
    bad = bad.select(F.col(id_col).alias(name))
    return docs.join(bad, docs[id_col] == bad[name], "left_anti")
