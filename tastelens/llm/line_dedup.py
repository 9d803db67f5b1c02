"""Near-equal lines across documents: the earliest stays, later ones go.

Two lines are near-equal if one becomes the other when at most one word is inserted, left
out or replaced; letter case and punctuation do not count. Lines of fewer than ``min_words``
words must be equal, as one word can change all that they say, and lines without any word
must have the same characters.

Each longer line emits the hash of itself and of every variant with one word left out, and
near-equal lines meet in equal hashes: a line meets a longer one in the variant that lacks the
extra word, and one of its own length in the variants that lack the differing word at the same
place. Variants of different places never meet, so what meets is within the edit bound but for
clashes of 64-bit hashes.

Long lines have as many variants as words. So only lines emit them that can have a partner:
one edit leaves either the first or the second half of a line as it was, and a line whose
halves occur nowhere else is left out beforehand.

Equal lines count once per step, however often they occur, and each step groups by hash with
partial sums, so no task gets all copies of a line. Null texts and blank lines never go.
Documents are ordered by id, then lines by place; a document without an id keeps all of its
lines.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .words import Runs, blocks, codes_of, free_name, hashed_words, map_arrow, mixed

MIN_WORDS = 10
_SALT = np.uint64(0xD6E8FEB86659FD93)


def half_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Four hashes a line: of both halves, cut as for its own length and for one word less."""
    runs, keys = Runs(words), []
    for fewer in (0, 1):
        size = ends - starts - fewer
        for side, hashes in enumerate((runs.whole(starts, starts + size // 2),
                                       runs.whole(ends - size // 2, ends))):
            keys.append(mixed(hashes + (2 * size + side).astype(np.uint64) * _SALT))
    return np.stack(keys, axis=1)


def _split(texts: list[str | None], places: list[list[int]] | None = None) -> tuple:
    """Lines of the texts, or those at the given places: text, place, words, bounds and line."""
    rows = [(i, k, x) for i, t in enumerate(texts) for k, x in enumerate((t or "").split("\n"))]
    if places is not None:
        wanted = [set(p) for p in places]
        rows = [r for r in rows if r[1] in wanted[r[0]]]
    text, place, lines = zip(*rows, strict=True)
    words, begins = hashed_words(lines)
    return np.array(text), np.array(place), words, begins[:-1], begins[1:], lines


def line_keys(lines: Sequence[str], words: np.ndarray, starts: np.ndarray,
              ends: np.ndarray) -> np.ndarray:
    """A hash of each line's words, or of its characters if it has none."""
    keys = Runs(words).whole(starts, ends)
    bare = np.flatnonzero(starts == ends)
    codes, begins = codes_of([lines[i].strip() for i in bare])
    keys[bare] = Runs(codes.astype(np.uint64)).whole(begins[:-1], begins[1:] - 1)
    return keys


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines with text: document id, place, a hash of the line and, if long, of its halves."""
    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, texts = batch.column(0), batch.column(1).to_pylist()
        for a, b in blocks(texts):
            text, place, words, starts, ends, lines = _split(texts[a:b])
            keys = line_keys(lines, words, starts, ends).view(np.int64)
            full = np.array([bool(x.strip()) for x in lines])
            long = ends - starts >= min_words
            for of in (np.flatnonzero(full & long), np.flatnonzero(full & ~long)):
                halves = (list(half_keys(words, starts[of], ends[of]).view(np.int64))
                          if long[of].any() else [None] * len(of))
                yield {"id": ids.take(pa.array(text[of] + a)), "place": place[of],
                       "line": keys[of], "halves": halves}

    kind = docs.schema["id"].dataType.simpleString()
    return map_arrow(docs, f"id {kind}, place int, line long, halves array<long>", run)


def _variants(docs: DataFrame) -> DataFrame:
    """Keys of the lines at ``places``: of the whole line, and two for each word left out.

    Kind 0 is the whole line, 1 a variant and 2 a variant with the place of its gap.
    """
    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, texts, wanted = batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()
        for a, b in blocks(texts):
            text, place, words, starts, ends, _ = _split(texts[a:b], wanted[a:b])
            line = np.repeat(np.arange(len(starts)), ends - starts)
            gaps = np.concatenate([np.arange(x, y) for x, y in zip(starts, ends, strict=True)])
            out = Runs(words).without(starts[line], ends[line], gaps)
            placed = mixed(out + (gaps - starts[line] + 1).astype(np.uint64) * _SALT)
            keys = np.concatenate((Runs(words).whole(starts, ends), out, placed))
            line = np.concatenate((np.arange(len(starts)), line, line))
            yield {"key": keys.view(np.int64), "id": ids.take(pa.array(text[line] + a)),
                   "kind": np.repeat(np.array([0, 1, 2], np.int8), [len(starts), len(out), len(out)]),
                   "place": place[line]}

    kind = docs.schema["id"].dataType.simpleString()
    return map_arrow(docs, f"key long, kind tinyint, id {kind}, place int", run)


def find_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document with lines to remove: its id, their places and the earliest ones.

    ``places`` counts lines from 0; ``first_ids`` holds, for each, the document of an earlier
    near-equal line. Lines of fewer than ``min_words`` words go only if equal.
    """
    docs = (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .where("id IS NOT NULL"))
    at = F.struct("id", "place")
    lines = _lines(docs, min_words).checkpoint()
    distinct = (lines.where("halves IS NOT NULL").groupBy("line")
                .agg(F.min(F.struct("id", "place", "halves")).alias("at")))

    halves = distinct.select("at.id", "at.place", F.explode("at.halves").alias("key"))
    by_key = Window.partitionBy("key")
    partnered = (halves.withColumn("n", F.max(at).over(by_key) != F.min(at).over(by_key))
                 .where("n").groupBy("id").agg(F.collect_set("place").alias("places")))
    # Only the first of equal lines emits variants. A whole line meets variants of longer lines;
    # those variants do not count as meeting each other.
    keys = _variants(docs.join(partnered, "id").select("id", "text", "places"))
    first = {k: F.min(F.when(F.col("kind") == k, at)).over(by_key) for k in (0, 1, 2)}
    near = (keys.withColumn("first", F.when(F.col("kind") == 0, first[1])
                            .when(F.col("kind") == 1, first[0]).otherwise(first[2]))
            .where(F.col("first") < at).groupBy("id", "place").agg(F.min("first").alias("near")))

    near = lines.join(near, ["id", "place"]).select("line", "near")
    leading = (lines.groupBy("line").agg(F.min(at).alias("at"), F.count("*").alias("copies"))
               .join(near, "line", "left").where("copies > 1 OR near IS NOT NULL")
               .select("line", F.least("at", "near").alias("first")))
    # Joined on the line and not grouped by it, so a very common line can be split over tasks.
    found = F.array_sort(F.collect_list(F.struct("place", F.col("first.id").alias("first_id"))))
    return (lines.select("id", "place", "line").join(leading, "line").where(at > F.col("first"))
            .groupBy("id").agg(found.alias("x"))
            .select(F.col("id").alias(id_col), F.col("x.place").alias("places"),
                    F.col("x.first_id").alias("first_ids")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        size_col: str = "n_chars", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without repeated lines, and without documents of which only those were left.

    ``size_col``, where the table has it, gets the length of a changed text.
    """
    found = find_repeated_lines(docs, id_col, text_col, min_words)
    name, places = free_name(docs, "line_doc_id"), free_name(docs, "line_places")
    found = found.select(F.col(id_col).alias(name), F.col("places").alias(places))
    lines = F.split(docs[text_col], "\n", -1)
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(F.col(places), i)), "\n")
    joined = docs.join(found, docs[id_col] == found[name], "left")
    columns = []
    for c in docs.columns:
        value = joined[c]
        if c == text_col:
            value = F.when(F.col(places).isNull(), value).otherwise(kept)
        elif c == size_col:
            value = F.when(F.col(places).isNull(), value).otherwise(
                F.length(kept)).cast(docs.schema[c].dataType)
        columns.append(value.alias(c))
    emptied = F.col(places).isNotNull() & ~kept.rlike(r"(?U)[^\s\x1C-\x1F]")
    return joined.where(~F.coalesce(emptied, F.lit(False))).select(*columns)
