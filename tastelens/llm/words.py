"""Words of many texts as NumPy arrays, and Arrow batches in and out of Spark tasks.

Texts are handled in blocks of about a million characters, so the arrays that a task
holds stay small however large its partition is; a single longer text is a block of
its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_CHARS = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_powers: dict[str, np.ndarray] = {}


def map_arrow(df: DataFrame, schema: T.StructType | str,
              function: Callable[[pa.RecordBatch], Iterable[dict]]) -> DataFrame:
    """Apply ``function`` to each Arrow batch; it yields dicts of output columns."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            for columns in function(batch):
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type)
                     for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def blocks(texts: Sequence[str | None], most: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``most`` characters together."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > most:
            yield start, i
            start, size = i, 0
        size += n + 1
    if start < len(texts):
        yield start, len(texts)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have, compared without case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def in_sample(id_col: str, share: float) -> Column:
    """Whether a row belongs to a sample of this share, by 63 bits of a hash of its id.

    The hash is fine enough to choose a few thousand of many billions of rows.
    """
    most = min(int(share * 2 ** 63), 2 ** 63 - 1)
    return F.shiftrightunsigned(F.xxhash64(id_col), 1) <= F.lit(most)


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base or of its inverse, modulo 2 ** 64."""
    if len(_powers.get(kind, ())) < n:
        factors = np.full(max(n, BLOCK_CHARS), _BASE if kind == "up" else _INVERSE, np.uint64)
        factors[0] = 1
        _powers[kind] = np.multiply.accumulate(factors)
    return _powers[kind]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def codes_of(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, a newline after each, and where each text starts."""
    texts = [t or "" for t in texts]
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.cumsum([0] + [len(t) + 1 for t in texts])


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of ASCII letters or digits and non-ASCII characters."""
    word = ((codes >= 128) | (codes - np.uint32(48) < 10) | (codes - np.uint32(97) < 26)
            | (codes - np.uint32(65) < 26))
    edges = np.flatnonzero(np.diff(word.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def hashed_words(texts: Sequence[str | None], fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of the texts, and the word at which each text starts.

    ``fold`` lower-cases all letters; otherwise only A-Z are lower-cased. The hashes do
    not depend on the process, so they can be compared between executors.
    """
    codes, begins = codes_of([(t or "").lower() for t in texts] if fold else texts)
    codes = codes + np.uint32(32) * (codes - np.uint32(65) < 26)
    starts, ends = word_spans(codes)
    n = len(codes)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(
        (codes.astype(np.uint64) + np.uint64(7)) * _MIX * _power("up", n)[:n], dtype=np.uint64)))
    hashes = mixed((sums[ends] - sums[starts]) * _power("down", n)[starts])
    return hashes, np.searchsorted(starts, begins)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` values; shorter input is one run; none stays none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i:i + len(total)]
    return mixed(total)


class Runs:
    """Hashes of any runs of a list of values, each from two running sums.

    A run's hash depends on its values and their order alone, not on where it starts.
    """

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        self.down = _power("down", n + 1)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(
            values * _power("up", n)[:n - 1], dtype=np.uint64)))

    def _sum(self, starts: np.ndarray, ends: np.ndarray, origins: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.down[origins]

    def whole(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the runs from ``starts`` to before ``ends``."""
        return mixed(self._sum(starts, ends, starts) + (ends - starts).astype(np.uint64) * _MIX)

    def without(self, starts: np.ndarray, ends: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Hashes of the runs without the value at ``places``, as if it had never been there."""
        rest = (self._sum(starts, places, starts) + self._sum(places + 1, ends, starts + 1))
        return mixed(rest + (ends - starts - 1).astype(np.uint64) * _MIX)
