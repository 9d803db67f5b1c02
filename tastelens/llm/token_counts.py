"""Exact token counts of every prefix of a text, for budgets and truncation.

A byte-pair vocabulary gives each prefix of a text one last token: the only one that ends there
and that the merges would leave beside the last token of what stands before it. So the count of a
prefix is the count before its last token plus one, and one pass over a text yields the counts of
all its prefixes. Stored next to the text, they say how many tokens any cut would have and where
a budget ends, without encoding anything again.

Vocabularies of this kind never join characters over the start of a word, which is marked with the
space before it. Counts are therefore worked out once per distinct word and added up; only runs of
spaces, whose merges come last, depend on what follows.

Null texts count as empty, and empty texts have no tokens. Texts may be of any length. Rows with
equal ids are counted each on their own, and a table without rows gives none.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import blocks, map_arrow

SPACE = "▁"  # how the vocabulary writes a space
CACHED_WORDS, CACHED_PAIRS = 400_000, 4_000_000
#: Words up to this length are worked out many at a time, position by position.
SHORT_WORD = 64
#: Pairs of tokens whose answer is found by array look-up; a slot keeps the latest of its pairs.
PAIR_SLOTS = 1 << 22
CODE_BITS = 21  # of a code point; tokens have fewer numbers than that, too


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A sentencepiece model, to be sent to the tasks as it is."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class PrefixCounter:
    """Token counts of all prefixes of texts under one byte-pair vocabulary.

    The vocabulary must write unknown characters as bytes and every text with a space before it,
    and must have no piece with a space after its first character, other than runs of spaces.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model)
        self.scores = {processor.id_to_piece(i): processor.get_score(i)
                       for i in range(processor.get_piece_size())
                       if not (processor.is_control(i) or processor.is_unknown(i)
                               or processor.is_unused(i) or processor.is_byte(i))}
        runs = [p for p in self.scores if not p.strip(SPACE)]
        if any(SPACE in p[1:] for p in self.scores if p.strip(SPACE)):
            raise ValueError("the vocabulary has pieces that reach over the start of a word")
        if processor.encode("a b", out_type=str) != processor.encode("a", out_type=str) + \
                processor.encode("b", out_type=str):
            raise ValueError("the vocabulary does not put a space before each text")
        # Tokens and their beginnings are numbered; each letter leads from one number to the next.
        self.texts = sorted({p[:i] for p in self.scores for i in range(len(p) + 1)})
        self.numbers = {text: i for i, text in enumerate(self.texts)}
        self.is_token = np.array([text in self.scores for text in self.texts])
        steps = sorted((self.numbers[t[:-1]] << CODE_BITS | ord(t[-1]), i)
                       for i, t in enumerate(self.texts) if t)
        self.steps, self.reached = np.array(steps, np.int64).T.copy()
        self.slot_pairs, self.slot_answers = np.full(PAIR_SLOTS, -1), np.zeros(PAIR_SLOTS, bool)
        # Tokens of a run of spaces; each further run as long as the longest piece adds one.
        self.run_length = max(map(len, runs))
        self.run_tokens = np.array([0, 1] + [len(processor.encode(" " * (i - 1)))
                                             for i in range(2, self.run_length)])
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text: the best pair of neighbours is joined until none is left."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def adjoin(self, before: str, piece: str) -> bool:
        """Whether the merges leave ``piece`` whole and apart from the token ``before`` it."""
        pair = before, piece
        found = self.pairs.get(pair)
        if found is None:
            found = self.pairs[pair] = self.merged(before + piece) == [p for p in pair if p]
        return found

    def word_counts(self, word: str) -> bytes:
        """For each prefix of a space and ``word``: twice its tokens, plus one if the space is
        a token of its own; as 32-bit numbers."""
        text, scores, begun, adjoin = SPACE + word, self.scores, self.numbers, self.adjoin
        size = len(text)
        last, counts, alone = [""] + [None] * size, [0] * (size + 1), [0] * (size + 1)
        for start in range(size):
            before, count = last[start], counts[start]
            for end in range(start + 1, size + 1):
                piece = text[start:end]
                if piece in scores:
                    tokens = 1
                elif end == start + 1:
                    tokens = len(piece.encode("utf-8", "surrogatepass"))
                elif piece in begun:
                    continue
                else:
                    break
                if last[end] is None and adjoin(before, piece):
                    last[end], counts[end] = piece, count + tokens
                    alone[end] = alone[start] if start else int(piece == SPACE)
        return (2 * np.array(counts[1:], np.int32) + np.array(alone[1:], np.int32)).tobytes()

    def token_text(self, number: int) -> str:
        """A token by its number; unknown characters are numbered after all tokens."""
        return self.texts[number] if number < len(self.texts) else chr(number - len(self.texts))

    def all_adjoin(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """``adjoin`` for many pairs of numbered tokens."""
        pairs = before << (CODE_BITS + 1) | tokens
        slots = (pairs * 0x1E3779B97F4A7C15 >> 41) & (PAIR_SLOTS - 1)
        missing = np.flatnonzero(self.slot_pairs[slots] != pairs)
        _, first = np.unique(pairs[missing], return_index=True)
        for i in missing[first].tolist():
            self.slot_answers[slots[i]] = self.adjoin(self.token_text(before[i]),
                                                      self.token_text(tokens[i]))
            self.slot_pairs[slots[i]] = pairs[i]
        answers = self.slot_answers[slots]
        for i in np.flatnonzero(self.slot_pairs[slots] != pairs).tolist():  # shared slots
            answers[i] = self.adjoin(self.token_text(before[i]), self.token_text(tokens[i]))
        return answers

    def follow(self, numbers: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """What each beginning of a token becomes with one more letter; 0 if no token has it."""
        steps = numbers << CODE_BITS | letters
        found = np.minimum(np.searchsorted(self.steps, steps), len(self.steps) - 1)
        return np.where(self.steps[found] == steps, self.reached[found], 0)

    def short_word_counts(self, words: list[str]) -> np.ndarray:
        """``word_counts`` of many words, longest first, one after another.

        All words are at the same position at a time, where all tokens that begin there are
        followed letter by letter.
        """
        codes = np.frombuffer((SPACE + SPACE.join(words)).encode("utf-32-le", "surrogatepass"),
                              np.uint32).astype(np.int64)
        ends = np.cumsum([len(w) + 1 for w in words])
        begins = np.append(0, ends[:-1])
        last = np.full(len(codes), -1)  # last token of the prefix that each character ends
        counts, alone = np.zeros(len(codes), np.int32), np.zeros(len(codes), np.int32)
        for start in range(ends[0]):
            live = np.searchsorted(begins - ends, -start)  # words that are longer
            place, stop = begins[:live] + start, ends[:live]
            begun = before = count = lone = np.zeros_like(place)
            if start:
                before, count, lone = last[place - 1], counts[place - 1], alone[place - 1]
            first = True
            while len(place):
                begun = self.follow(begun, codes[place])
                token, size, is_token = begun, np.ones_like(begun), self.is_token[begun]
                if first:  # unknown characters are written as their bytes
                    code = codes[place]
                    token = np.where(is_token, begun, len(self.texts) + code)
                    size += ~is_token * (0 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
                    is_token = np.ones_like(is_token)
                new = np.flatnonzero(is_token & (last[place] < 0))
                new = new[self.all_adjoin(before[new], token[new])]
                last[place[new]], counts[place[new]] = token[new], count[new] + size[new]
                alone[place[new]] = lone[new] if start else token[new] == self.numbers[SPACE]
                on = np.flatnonzero((begun > 0) & (place + 1 < stop))
                place, stop, begun = place[on] + 1, stop[on], begun[on]
                before, count, lone, first = before[on], count[on], lone[on], False
        return 2 * counts + alone

    def learn(self, texts: list[list[str]]) -> None:
        """Work out the words of the texts that are not known yet."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs.clear()
        new = sorted(set().union(*texts).difference(self.words), key=len, reverse=True)
        long = sum(len(word) > SHORT_WORD for word in new)
        for word in new[:long]:
            self.words[word] = self.word_counts(word)
        if new := new[long:]:
            counts, end = self.short_word_counts(new).tobytes(), 0
            for word in new:
                begin, end = end, end + 4 * len(word) + 4
                self.words[word] = counts[begin:end]

    def spaces(self, length: np.ndarray) -> np.ndarray:
        """Tokens of runs of so many spaces."""
        return length // self.run_length + self.run_tokens[length % self.run_length]

    def counts(self, words: list[str]) -> np.ndarray:
        """Token counts of all prefixes of a text, from none to all of its characters.

        ``words`` are the parts between its spaces, and must have been learnt.
        """
        if words == [""]:
            return np.zeros(1, np.int32)
        parts = list(map(self.words.__getitem__, words))
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        coded = np.frombuffer(b"".join(parts), np.int32)
        found, ends = coded >> 1, np.cumsum(sizes)
        if (sizes == 1).any():
            # A word after several spaces: those that it does not take in form a run.
            alone, place = coded & 1, np.arange(len(words))
            run = place - np.maximum.accumulate(np.append(-1, np.where(sizes > 1, place, -1)))[:-1]
            found = found - alone + self.spaces(np.repeat(run, sizes) - 1 + alone)
            total = found[ends - 1] * ((sizes > 1) | (place == len(words) - 1))
        else:
            total = found[ends - 1]
        found = found + np.repeat(np.cumsum(total) - total, sizes)
        found[0] = 0  # an empty prefix has not even the space before the text
        return found.astype(np.int32)


@lru_cache(maxsize=1)
def counter_of(model: bytes) -> PrefixCounter:
    """One counter for all tasks of a Python worker, with the words that it has learnt."""
    return PrefixCounter(model)


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 prefixes: bool = True) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_tokens`` and ``prefix_tokens``.

    ``prefix_tokens`` holds the token counts of the text's first 0, 1, 2, ... characters.
    Without ``prefixes`` only the last of them is returned, as ``n_tokens``.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           *T.StructType.fromDDL("n_bytes long, n_tokens long"),
                           *(T.StructType.fromDDL("prefix_tokens array<int>") if prefixes else [])])
    source = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        counter = counter_of(source.value)
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for a, b in blocks(texts):
            split = [t.replace(" ", SPACE).split(SPACE) for t in texts[a:b]]
            counter.learn(split)
            counts = [counter.counts(words) for words in split]
            yield {"id": batch.column(0).slice(a, b - a),
                   "n_bytes": [len(t.encode()) for t in texts[a:b]],
                   "n_tokens": [int(c[-1]) for c in counts],
                   "prefix_tokens": counts if prefixes else None}

    return map_arrow(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")),
                     schema, run).withColumnRenamed("id", id_col)


def characters_within(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """How many characters from the start of a text fit into a budget of tokens.

    A longer prefix can have fewer tokens than a shorter one, so this is the last that fits.
    """
    counts = F.col(prefix_tokens) if isinstance(prefix_tokens, str) else prefix_tokens
    fits = F.transform(F.reverse(counts), lambda n: n <= budget)
    return F.size(counts) - F.array_position(fits, True)
