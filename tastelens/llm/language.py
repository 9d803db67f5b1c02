"""Language of documents from a linear-chain conditional random field over their words.

Every word gets a label, so text that switches between languages is followed word by word. A
word's features are itself (the lexicon), its beginnings and endings, and its character pairs
and triples, all hashed. Learned transitions say how languages follow each other, and the
forward-backward algorithm turns both into label probabilities of each word. A document's
language is the one with the most expected words; its share of all words is the score.

The model is fitted on a sample of ``TRAINING_DOCUMENTS`` labelled documents, from which
sequences are put together that switch between documents. Scoring reads whole texts.

Texts that are null or have no letter get the language ``und`` and the score 0. Without any
labelled document, all do. Words are runs of letters without case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import blocks, codes_of, in_sample, map_arrow, mixed

TRAINING_DOCUMENTS = 2_000
TABLE_BITS = 17
SEQUENCES, SEQUENCE_WORDS, PART_WORDS = 6_000, 32, 16
PASSES, BATCH, RATE, DECAY = 4, 250, 0.3, 1e-5
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Words in lower case; number signs such as ``½``, which the pattern lets in, are no letters."""
    return [w if w.isalpha() else letters for w in _WORD.findall((text or "").lower())
            if w.isalpha() or (letters := "".join(filter(str.isalpha, w)))]


def features(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the words, one word after another, and where each word's begin."""
    codes, starts = codes_of([f"^{w}" for w in words])  # a newline ends each word
    codes = codes.astype(np.uint64) + np.uint64(1)
    place = np.arange(len(codes))
    word = np.repeat(np.arange(len(words)), np.diff(starts))
    pairs = codes[:-1] * np.uint64(1_000_003) + codes[1:]
    triples = pairs[:-1] * np.uint64(1_000_003) + codes[2:]
    whole = np.add.reduceat(mixed(codes * np.uint64(31) + (place - starts[word]).astype(np.uint64)
                                  * np.uint64(0x9E3779B97F4A7C15)), starts[:-1])
    hashes = np.concatenate((mixed(pairs), mixed(triples + np.uint64(7)), mixed(whole)))
    owner = np.concatenate((word[:-1], word[:-2], np.arange(len(words))))
    # Pairs and triples that reach into the next word belong to none.
    inside = np.concatenate((word[:-1] == word[1:], word[:-2] == word[2:], np.ones(len(words), bool)))
    hashes, owner = hashes[inside], owner[inside]
    order = np.argsort(owner, kind="stable")
    slots = (hashes[order] >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return slots, np.searchsorted(owner[order], np.arange(len(words)))


def forward_backward(scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                     moves: np.ndarray, count: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and if ``count``, expected numbers of label pairs.

    Sequences lie one after another in ``scores``.
    All sequences advance together, the longest first, so each step is one array operation.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    local = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(moves)
    ahead, back = local.copy(), np.ones_like(local)
    active = np.searchsorted(-sizes, -np.arange(1, (sizes.max() if len(sizes) else 0) + 1), "right")
    for t, n in enumerate(active):
        at = starts[:n] + t
        if t:
            ahead[at] *= ahead[at - 1] @ step
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    follows = np.zeros_like(step)
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        after = local[at] * back[at]
        value = after @ step.T
        if count:
            follows += (ahead[at - 1] / (ahead[at - 1] * value).sum(axis=1, keepdims=True)).T @ after
        back[at - 1] = value / value.sum(axis=1, keepdims=True)
    both = ahead * back
    return both / both.sum(axis=1, keepdims=True), follows * step


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray  # feature slot by label
    moves: np.ndarray  # label by next label

    def score_words(self, words: Sequence[str]) -> np.ndarray:
        slots, begins = features(words)
        return np.add.reduceat(self.weights[slots], begins, axis=0)

    def shares(self, texts: Sequence[str | None]) -> np.ndarray:
        """Expected share of each label in each text's words; a row without words is 0."""
        split = [words_of(t) for t in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        out = np.zeros((len(split), len(self.labels)))
        if not sizes.sum() or not self.labels:
            return out
        known = {w: i for i, w in enumerate(set().union(*split))}
        scores = self.score_words(list(known))
        ids = np.fromiter((known[w] for words in split for w in words), np.int64, sizes.sum())
        full = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[full]
        chances, _ = forward_backward(scores[ids], starts, sizes[full], self.moves)
        out[full] = np.add.reduceat(chances, starts, axis=0) / sizes[full, None]
        return out


def fit(texts: Sequence[str], langs: Sequence[str], seed: int = 7) -> LanguageModel:
    """Fit the model on labelled texts by gradient steps on the sequences' likelihood."""
    rng = np.random.default_rng(seed)
    labels = sorted(set(langs))
    split = [(words_of(t), labels.index(x)) for t, x in zip(texts, langs, strict=True)]
    by_label = [[w for w, y in split if y == k and w] for k in range(len(labels))]
    labels_left = [k for k, docs in enumerate(by_label) if docs]
    model = LanguageModel(labels, np.zeros((1 << TABLE_BITS, len(labels)), np.float32),
                          np.zeros((len(labels), len(labels))))
    if not labels_left:
        return model
    sequences, targets = [], []
    for _ in range(SEQUENCES):
        words: list[str] = []
        marks: list[int] = []
        while len(words) < SEQUENCE_WORDS:
            k = labels_left[rng.integers(len(labels_left))]
            doc = by_label[k][rng.integers(len(by_label[k]))]
            at = rng.integers(max(1, len(doc) - PART_WORDS + 1))
            part = doc[at:at + PART_WORDS]
            words += part
            marks += [k] * len(part)
        sequences.append(words[:SEQUENCE_WORDS])
        targets.append(marks[:SEQUENCE_WORDS])
    squares = np.full(model.weights.shape, 1e-2, np.float32)
    move_squares = np.full(model.moves.shape, 1e-2)
    eye = np.eye(len(labels))
    for _ in range(PASSES):
        order = rng.permutation(SEQUENCES)
        for i in range(0, SEQUENCES, BATCH):
            chosen = order[i:i + BATCH]
            words = [w for j in chosen for w in sequences[j]]
            truth = eye[np.array([targets[j] for j in chosen]).ravel()]
            slots, begins = features(words)
            scores = np.add.reduceat(model.weights[slots], begins, axis=0)
            starts = np.arange(len(chosen)) * SEQUENCE_WORDS
            chances, follows = forward_backward(
                scores, starts, np.full(len(chosen), SEQUENCE_WORDS), model.moves, count=True)
            error = np.repeat((truth - chances) / len(chosen),
                              np.diff(np.append(begins, len(slots))), axis=0)
            grad = np.stack([np.bincount(slots, error[:, k], 1 << TABLE_BITS)
                             for k in range(len(labels))], axis=1) - DECAY * model.weights
            squares += grad ** 2
            model.weights += (RATE * grad / np.sqrt(squares)).astype(np.float32)
            seen = truth.reshape(len(chosen), SEQUENCE_WORDS, -1)
            seen = np.einsum("bti,btj->ij", seen[:, :-1], seen[:, 1:])
            move = (seen - follows) / len(chosen)
            move_squares += move ** 2
            model.moves += RATE * move / np.sqrt(move_squares)
    return model


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          id_col: str = "doc_id", sample: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on about ``sample`` of the documents with a language, chosen by a hash of their id."""
    known = docs.where(docs[lang_col].isNotNull() & docs[text_col].isNotNull())
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(in_sample(id_col, share)) \
        .select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).limit(2 * sample)
    rows = sorted((r.lang, r.text) for r in chosen.collect())
    return fit([t for _, t in rows], [x for x, _ in rows])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred`` and ``score``."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        texts, model = batch.column(1).to_pylist(), held.value
        for a, b in blocks(texts, 4_000_000):
            shares = model.shares(texts[a:b])
            best = shares.max(axis=1, initial=0.0)
            langs = [model.labels[k] if s > 0 else UNKNOWN for k, s in
                     zip(shares.argmax(axis=1) if model.labels else best, best, strict=True)]
            yield {"id": batch.column(0).slice(a, b - a), "lang_pred": langs,
                   "score": np.clip(best, 0, 1)}

    kind = docs.schema[id_col].dataType.simpleString()
    out = map_arrow(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")),
                    f"id {kind}, lang_pred string, score double", run)
    return out.withColumnRenamed("id", id_col)
