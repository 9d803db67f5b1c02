"""Quality of documents by logistic regression on hashed word n-grams.

A word counts as itself and by its shape: how it is capitalised, which symbols it holds and
whether it repeats the word before it. Single words and pairs, of both kinds, are hashed into
one table of weights. Training follows the regularised leader: each weight comes in closed form
from the sum of its gradients, and stays 0 until that sum is large enough, so the model is
sparse. A score is the sparse dot product of a document's n-gram shares and the weights.

The model is fitted on a sample of ``TRAINING_DOCUMENTS`` labelled documents; scoring reads whole
texts. Null and empty texts have no n-grams and get the score of the bias alone. Without any
labelled document, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Runs, blocks, codes_of, in_sample, map_arrow, mixed

TRAINING_DOCUMENTS = 6_000
TABLE_BITS = 18
PASSES = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1


def ngrams(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, table slots of its n-grams and their weights in the dot product."""
    codes, begins = codes_of(texts)
    space = (codes == 32) | (codes - np.uint32(9) < 5)
    edges = np.flatnonzero(np.diff((~space).astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    upper = codes - np.uint32(65) < 26
    letter = upper | (codes - np.uint32(97) < 26) | (codes >= 128)
    lower = (codes + np.uint32(32) * upper).astype(np.uint64) + np.uint64(1)
    words = Runs(lower).whole(starts, ends)

    def counts(of: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(of)))
        return total[ends] - total[starts]

    capitals, letters = counts(upper), counts(letter)
    case = np.where(capitals == 0, 0, np.where(capitals * 2 > letters, 2, 1) + (letters > 1))
    # The last character, if it is a symbol, and how many symbols there are, up to three.
    last = np.where(letter[ends - 1], 0, codes[ends - 1]) if len(ends) else np.zeros(0)
    again = np.concatenate(([False], words[1:] == words[:-1]))[:len(words)]
    shape = mixed((case + 8 * np.minimum(ends - starts - letters, 3) + 64 * again
                   + 128 * last.astype(np.int64)).astype(np.uint64) + np.uint64(1))
    bounds = np.searchsorted(starts, begins)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        w, s = words[a:b], shape[a:b]
        hashes = np.concatenate((w, mixed(w[:-1] * np.uint64(3) + w[1:]), s,
                                 mixed(s[:-1] * np.uint64(5) + s[1:])))
        slots, n = np.unique((hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int32),
                             return_counts=True)
        yield slots, (n / np.sqrt(np.sum(n * n, dtype=float))).astype(np.float32)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The probability of good quality for each text."""
        sums = [self.bias + float(self.weights[s] @ v) for s, v in ngrams(texts)]
        return 1 / (1 + np.exp(-np.clip(np.array(sums, float), -50, 50)))


def fit(rows: Sequence[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> QualityModel:
    """Follow the regularised leader over rows of (slots, values, label)."""
    size = 1 << TABLE_BITS  # the bias is one slot more, always present
    gradients, squares, weights = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    rng = np.random.default_rng(seed)
    rows = [(np.append(s, size), np.append(v, 1.0), y) for s, v, y in rows]
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            slots, values, label = rows[i]
            z, n = gradients[slots], squares[slots]
            w = np.where(np.abs(z) <= L1, 0.0,
                         -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))
            error = 1 / (1 + np.exp(-np.clip(w @ values, -50, 50))) - label
            g = error * values
            more = n + g * g
            gradients[slots] = z + g - (np.sqrt(more) - np.sqrt(n)) / ALPHA * w
            squares[slots] = more
    strong = np.abs(gradients) > L1
    weights[strong] = (-(gradients - np.sign(gradients) * L1)
                       / ((BETA + np.sqrt(squares)) / ALPHA + L2))[strong]
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def train(docs: DataFrame, text_col: str = "text", label_col: str = "quality",
          id_col: str = "doc_id", sample: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit on about ``sample`` of the labelled rows, chosen by a hash of their id."""
    known = docs.where(docs[label_col].isNotNull())
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(in_sample(id_col, share)) \
        .select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                F.col(label_col).cast("int").alias("label")).limit(2 * sample)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch.column(1).to_pylist()
        for a, b in blocks(texts):
            found = list(ngrams(texts[a:b]))
            yield {"id": batch.column(0).slice(a, b - a), "label": batch.column(2).slice(a, b - a),
                   "slots": [s for s, _ in found], "shares": [v for _, v in found]}

    kind = docs.schema[id_col].dataType.simpleString()
    table = map_arrow(chosen, f"id {kind}, label int, slots array<int>, shares array<float>",
                      run).toArrow().sort_by("id")
    rows = [(s.values.to_numpy(), v.values.to_numpy(), y.as_py()) for s, v, y in
            zip(table["slots"], table["shares"], table["label"], strict=True)]
    return fit(rows)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: id and ``score``, the probability of good quality."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch.column(1).to_pylist()
        for a, b in blocks(texts):
            yield {"id": batch.column(0).slice(a, b - a), "score": held.value.score(texts[a:b])}

    kind = docs.schema[id_col].dataType.simpleString()
    out = map_arrow(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")),
                    f"id {kind}, score double", run)
    return out.withColumnRenamed("id", id_col)
