"""Packing of tokenized documents into training sequences of a fixed length.

Documents keep their order. A sequence is a run of the token stream; where runs end is
chosen by dynamic programming over the ends of documents and sentences, minimising the
padding plus a penalty for every document that is cut. The best start of each run comes
from a monotone queue, so the work is linear in the number of possible cuts.

Every partition packs its own stream, a bounded stretch at a time: the cuts of a stretch
are final except near its end, where the next one goes on. The tokens left at the end of
a partition form sequences whose lengths are powers of two, which need no padding.

Null and empty texts are documents of the closing token alone. A table without rows gives
no pieces. Repeated rows are packed each on their own.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
STRETCH_TOKENS = 1 << 19
#: Cost, in tokens of padding, of cutting a document between or inside sentences.
SENTENCE_CUT, INNER_CUT = 4, 12
#: Inside a longer sentence, a cut is possible after so many tokens.
INNER_STEP = 32
#: So many words stay in a worker's memory from one block of texts to the next.
CACHED_WORDS = 200_000
#: Texts are split into words and numbered by so many bytes at a time.
BLOCK_BYTES = 1 << 25

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, to be sent to the tasks as text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


#: A run of letters that stand for themselves in lower case, then ASCII punctuation: its ids
#: are those of the letters and of the punctuation.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([^A-Za-z0-9'\x00-\x20\x7f-\U0010ffff]*)")

#: The tokenizer writes bytes as characters; those that cannot be printed follow from 256 on.
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(
    b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b))}


class WordEncoder:
    """Token ids of whole texts from the ids of their distinct words.

    The tokenizer never joins characters across white space, nor letters with punctuation,
    so a text's ids are its words' ids one after another; repeated words are encoded once.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def ids_of(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit numbers; runs of letters are remembered."""
        letters, marks = [], []
        for word in words:
            mark = ""
            if word.isascii() and word.isalpha():
                word = word.lower()
            elif plain := _PLAIN.fullmatch(word):
                word, mark = plain[1].lower(), plain[2]
            letters.append(word)
            marks.append(mark)
        parts, rest, model = self.parts, [], self.tokenizer.model
        for part in set(letters).union(marks).difference(parts):
            if part.isalpha() and (part.isascii() or _PLAIN.fullmatch(part)):
                written = (part if part.isascii() else
                           part.encode().decode("latin-1").translate(_BYTE_LETTERS))
                parts[part] = array("I", [t.id for t in model.tokenize(written)]).tobytes()
            else:
                rest.append(part)
        for part, found in zip(rest, self.tokenizer.encode_batch(rest, add_special_tokens=False),
                               strict=True):
            parts[part] = np.array(found.ids, "<u4").tobytes()
        if len(parts) > CACHED_WORDS:  # not kept while the worker does something else
            self.parts = {"": b""}
        return [parts[a] + parts[b] if b else parts[a] for a, b in zip(letters, marks, strict=True)]

    def learn(self, texts: list[list[bytes]]) -> None:
        """Add the words of the texts to ``words``, which holds the ids of each."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = list(set().union(*texts).difference(self.words))
        self.words.update(zip(new, self.ids_of([w.decode("utf-8", "surrogatepass") for w in new]),
                              strict=True))

    def encode(self, texts: pa.Array, end: int) -> Iterator[tuple[bytes, np.ndarray]]:
        """Each text's ids as little-endian 32-bit numbers, closed by ``end``, and its possible cuts.

        A cut is (tokens before it, cost); the last one is the document's end. Arrow numbers the
        distinct words of all texts, so only those are looked up one by one.
        """
        split = pc.ascii_split_whitespace(texts)
        numbered = split.flatten().dictionary_encode()
        words = numbered.dictionary
        parts = self.ids_of(words.to_pylist())
        table = np.frombuffer(b"".join(parts), "<u4")
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        begins = np.cumsum(sizes) - sizes
        closing = pc.match_substring_regex(words, r"[.!?]\z").to_numpy(zero_copy_only=False)
        numbers = numbered.indices.to_numpy(zero_copy_only=False)
        lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        closer, start = np.array([end], "<u4"), 0
        for length in lengths.tolist():
            own = numbers[start:start + length]
            start += length
            size = sizes[own]
            after = np.cumsum(size)
            places = np.repeat(begins[own] - after + size, size)
            places += np.arange(len(places))
            yield np.append(table[places], closer).tobytes(), _cuts(after, closing[own], len(places) + 1)


def _cuts(after: np.ndarray, closing: np.ndarray, size: int) -> np.ndarray:
    """Possible cuts of a document of ``size`` tokens: (tokens before it, cost).

    ``after`` counts the tokens up to the end of each word; ``closing`` words end a sentence.
    """
    ends = np.append(after[closing & (after < size - 1) & (after > 0)], size)
    costs = np.full(len(ends), SENTENCE_CUT)
    costs[-1] = 0
    gaps = np.diff(ends, prepend=0)
    steps = (gaps - 1) // INNER_STEP
    if steps.any():
        nth = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps) + 1
        inner = np.repeat(ends - gaps, steps) + INNER_STEP * nth
        costs = np.append(costs, np.full(len(inner), INNER_CUT))
        ends = np.append(ends, inner)
        order = np.argsort(ends, kind="stable")
        ends, costs = ends[order], costs[order]
    return np.stack([ends, costs])


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, with the words that it has learnt."""
    return WordEncoder(definition)


def best_cuts(places: list[int], costs: list[int], most: int) -> list[int]:
    """Cuts that split a stream into runs of at most ``most`` tokens at the least cost.

    ``places`` rise by at most ``most``, from 0 (not listed) to the end of the stream. A run
    costs its padding to ``most`` and the cost of the cut at its end; the last run is free.
    """
    places, costs = [0, *places], [0, *costs]
    total, before = [0] * len(places), [0] * len(places)
    queue = deque([(0, 0)])  # (cost so far plus place, index), rising in both
    for j in range(1, len(places)):
        here = places[j]
        while here - places[queue[0][1]] > most:
            queue.popleft()
        least, before[j] = queue[0]
        total[j] = value = least + most - here + costs[j]
        value += here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    # The stream goes on or ends after its last place: the last run needs no padding.
    last = len(places) - 1
    first = next(i for i in range(last + 1) if places[last] - places[i] <= most)
    j = min(range(first, last), key=lambda i: (total[i], -i)) if first < last else last
    chosen = [places[last]]
    while j:
        chosen.append(places[j])
        j = before[j]
    return chosen[::-1]


def powers_of_two(tokens: int) -> list[int]:
    """The powers of two that add up to ``tokens``, largest first."""
    return [1 << i for i in range(tokens.bit_length() - 1, -1, -1) if tokens >> i & 1]


def _pieces(docs: list[tuple], runs: list[int], sequence: int) -> Iterator[tuple]:
    """Split the documents at the ends of runs. docs: (id, ids, tokens before, all tokens)."""
    docs = iter(docs)
    doc_id, ids, start, size = next(docs)
    for run in runs:
        offset = 0
        while offset < run:
            if not ids:
                doc_id, ids, start, size = next(docs)
            length = min(len(ids) // 4, run - offset)
            yield (doc_id, start, length, zlib.crc32(ids[:4 * length]), size, sequence, offset)
            ids, start, offset = ids[4 * length:], start + length, offset + length
        sequence += 1


def pack(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS,
         end: int = END_OF_DOCUMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    ``tokenizer`` is a definition as read by ``read_tokenizer``; the token ``end`` closes
    each document. ``ids_crc32`` is the checksum of the piece's ids.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", id_type), *T.StructType.fromDDL(PIECES)])
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, encoder = to_arrow_schema(schema), encoder_of(source.value)
        sequence = TaskContext.get().partitionId() << 40
        held: list[tuple] = []  # documents, or their rest, that are not packed yet
        cuts: list[np.ndarray] = []
        tokens = 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held, cuts, tokens
            if not tokens:
                return
            places, costs = np.concatenate(cuts, axis=1)
            ends = best_cuts(places.tolist(), costs.tolist(), sequence_tokens)
            runs = np.diff(ends, prepend=0).tolist()
            rest = runs.pop()
            if last:
                runs += powers_of_two(rest)
                rest = 0
            rows = list(_pieces(held, runs, sequence)) if runs else []
            sequence += len(runs)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), arrow, strict=True)],
                    schema=arrow)
            done = tokens - rest
            cuts = [np.stack([places[places > done] - done, costs[places > done]])]
            kept, need = [], rest
            while need:
                doc_id, ids, start, size = held.pop()
                over = max(0, len(ids) // 4 - need)
                kept.append((doc_id, ids[4 * over:], start + over, size))
                need -= len(ids) // 4 - over
            held, tokens = kept[::-1], rest

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), pc.fill_null(batch.column(1), "")
            block = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // BLOCK_BYTES
            edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
            for a, b in pairwise(edges):
                for doc_id, (ids, ends) in zip(doc_ids[a:b], encoder.encode(texts[a:b], end), strict=True):
                    held.append((doc_id, ids, 0, len(ids) // 4))
                    cuts.append(ends + np.array([[tokens], [0]]))
                    tokens += len(ids) // 4
                    if tokens >= STRETCH_TOKENS:
                        yield from flush(False)
        yield from flush(True)

    out = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(run, schema)
    return out.withColumnRenamed("id", id_col)
