"""Groups of near-duplicate documents, found by order-sensitive minimum hashing.

A document is the sequence of its runs of five words (without case and punctuation), each
labelled with how often it has occurred before. A sketch takes the few runs with the smallest
hashes and keeps them in text order, so equal sketches point to texts that an alignment would
match, not just to equal sets of words. Documents that share one of several sketches are
candidates; an alignment within a band decides. The band is what the threshold leaves room
for. The similarity is the number of aligned runs over the number of all distinct ones.

Copies of a text count once. Among documents that share a sketch, not all pairs are compared,
and none that are already linked through others:

1. The first document of each sketch is compared with the others.
2. Where that leaves documents apart, the one whose runs are the most common among all such
   documents is compared with the others. It is close to what a group was copied from.
3. Documents that are still apart differ from the group's common text in many runs. Two of them
   can only be similar enough if they share one of their rarest runs, so they are joined on
   those, within the bounds that lengths and places in the order of rarity set.

Work thus grows with the size of a group and not with its square, and no candidate is lost.
Before the alignment, pairs are left out whose parities of runs prove them to be too different.

Null texts and texts without words are alone in their group. Texts under five words are one
run, so they match only equal ones. Rows with equal ids count as one document, which stays or
goes with all of its rows. Ties go to the smallest id.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, stored
from .words import blocks, free_name, hashed_words, map_arrow, mixed, windows

RUN_WORDS = 5
SIMILARITY = 0.8
#: Sketches a document, and runs in each. At the threshold, 0.8 ** 3 = 0.51 of pairs share a
#: given sketch and all but one in 5,000 share at least one of twelve.
SKETCHES, SKETCH_RUNS = 12, 3
#: Parities of a document's runs, in words of 64 bits.
PARITY_WORDS = 16
#: Slots that ids are dealt to by hash. The taken ones are sent to all tasks, so they are bounded.
ID_SLOTS = 1 << 22

_FACTORS = mixed(np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def labelled_runs(words: np.ndarray) -> np.ndarray:
    """Hashes of the runs of five words, each with the number of equal ones before it."""
    runs = windows(words, RUN_WORDS)
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(runs) else np.zeros(0, bool)
    if new.all():
        return runs
    place = np.arange(len(runs))
    seen = np.empty(len(runs), np.uint64)
    seen[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mixed(runs + seen * _FACTORS[0])


def order_sketches(runs: np.ndarray) -> np.ndarray:
    """For each hash function, a hash of the runs with the smallest values, in text order."""
    ranks = runs[None, :] * _FACTORS[:SKETCHES, None]
    ranks ^= ranks >> np.uint64(32)
    ranks *= _FACTORS[-1]
    size = min(SKETCH_RUNS, len(runs))
    least = np.argpartition(ranks, size - 1, axis=1)[:, :size] if size < len(runs) else \
        np.tile(np.arange(size), (SKETCHES, 1))
    chosen = runs[np.sort(least, axis=1)]
    total = np.arange(1, SKETCHES + 1, dtype=np.uint64)
    for i in range(size):
        total = mixed(total * _FACTORS[1] + chosen[:, i])
    return total


def parities(runs: np.ndarray) -> np.ndarray:
    """For each slot that runs are dealt to by hash, whether it got an odd number of them.

    A run that only one of two texts has changes one parity, so texts differ in at least as
    many runs as parities.
    """
    slots = (runs >> np.uint64(32)).astype(np.int64) % (64 * PARITY_WORDS)
    odd = np.bincount(slots, minlength=64 * PARITY_WORDS).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def alignment(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY) -> float:
    """Aligned runs over all runs of two texts, or 0 if that is below ``threshold``.

    ``a`` and ``b`` are labelled runs, so a value occurs once in each. The longest common
    subsequence is then the longest rising chain among the places of equal values.
    """
    total = len(a) + len(b)
    least = threshold * total / (1 + threshold)  # aligned runs that the threshold asks for
    if min(len(a), len(b)) < least - 1e-9:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = (i - j <= len(a) - least + 1e-9) & (j - i <= len(b) - least + 1e-9)
    if np.count_nonzero(near) < least - 1e-9:
        return 0.0
    j = j[near][np.argsort(i[near])]
    aligned = len(j)
    if (j[1:] < j[:-1]).any():
        chain: list[int] = []
        for x in j.tolist():
            k = bisect_left(chain, x)
            chain[k:k + 1] = [x]
        aligned = len(chain)
    return aligned / (total - aligned) if aligned >= least - 1e-9 else 0.0


def _sketched(docs: DataFrame) -> DataFrame:
    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch.column(1).to_pylist()
        copies, sketches = [], []
        for a, b in blocks(texts):
            words, begins = hashed_words(texts[a:b])
            for x, y in zip(begins[:-1], begins[1:], strict=True):
                own = words[x:y]
                copies.append(int(own_hash(own)) if y > x else None)
                sketches.append(order_sketches(labelled_runs(own)).view(np.int64) if y > x else [])
        yield {"id": batch.column(0), "copy": copies, "sketches": sketches}

    kind = docs.schema["id"].dataType.simpleString()
    return map_arrow(docs, f"id {kind}, copy long, sketches array<long>", run)


def own_hash(words: np.ndarray) -> np.int64:
    """A hash of a whole text's words in order."""
    powers = np.multiply.accumulate(np.full(len(words), _FACTORS[2]))
    return mixed(np.array([np.sum(words * powers, dtype=np.uint64)])).view(np.int64)[0]


def _aligned_parts(docs: DataFrame) -> DataFrame:
    """The labelled runs of each document, their number and their parities."""
    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch.column(1).to_pylist()
        for a, b in blocks(texts):
            words, begins = hashed_words(texts[a:b])
            runs = [labelled_runs(words[x:y]) for x, y in zip(begins[:-1], begins[1:], strict=True)]
            yield {"id": batch.column(0).slice(a, b - a), "runs": [r.view(np.int64) for r in runs],
                   "size": [len(r) for r in runs], "parity": [parities(r) for r in runs]}

    kind = docs.schema["id"].dataType.simpleString()
    return map_arrow(docs, f"id {kind}, runs array<long>, size int, parity array<long>", run)


def _likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose id is not in ``ids``; none that is there is left out.

    Ids are compared by slot where the rows are, so long rows without a partner need no shuffle.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_SLOTS))
    taken = F.broadcast(ids.select(slot.alias("slot")).distinct())
    return rows.join(taken, slot == taken["slot"], "left_semi")


def _among(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``rows`` of the documents in ``members``."""
    ids = members.select("id").distinct()
    return _likely_among(rows, ids).join(ids, "id", "left_semi")


def _similar(pairs: DataFrame, runs: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs (a, b) whose texts are similar enough, each once."""
    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        keep = [alignment(x.values.to_numpy().view(np.uint64), y.values.to_numpy().view(np.uint64),
                          threshold) > 0
                for x, y in zip(batch.column(2), batch.column(3), strict=True)]
        part = batch.filter(pa.array(keep, pa.bool_()))
        yield {"a": part.column(0), "b": part.column(1)}

    pairs = stored(pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct())
    runs = _likely_among(runs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    full = (pairs.join(runs.selectExpr("id AS a", "runs AS runs_a"), "a")
            .join(runs.selectExpr("id AS b", "runs AS runs_b"), "b")
            .select("a", "b", "runs_a", "runs_b"))
    kind = pairs.schema["a"].dataType.simpleString()
    return stored(map_arrow(full, f"a {kind}, b {kind}", run))


def _pairs_with_leader(members: DataFrame, order: list[str], threshold: float) -> DataFrame:
    """The first member of each bucket with every other one that may be similar enough."""
    leader = F.min_by(F.struct("id", "root", "size", "parity"), F.struct(*order))
    leading = members.groupBy("bucket").agg(leader.alias("first"))
    apart = " + ".join(f"bit_count(parity[{i}] ^ first.parity[{i}])" for i in range(PARITY_WORDS))
    most = (1 - threshold) / (1 + threshold)  # share of runs that only one of both texts has
    return (members.join(leading, "bucket")
            .where(f"root != first.root AND {apart} <= {most + 1e-9} * (size + first.size)")
            .selectExpr("first.id AS a", "id AS b"))


def _still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the buckets that hold documents of different groups, with their groups."""
    groups = connected_components(links).selectExpr("node AS id", "root")
    members = (members.drop("root").join(groups, "id", "left")
               .withColumn("root", F.coalesce("root", "id")))
    several = (members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
               .where("low != high").select("bucket"))
    return stored(members.join(several, "bucket"))


def _rarest_runs(runs: DataFrame, threshold: float) -> DataFrame:
    """For each document, how common its runs are among all given ones, and its rarest runs.

    A similar enough text has at least one of ``rarest``. Runs that no other document has are
    the rarest of all and are left out; ``alone`` is their number.
    """
    each = runs.select("id", "size", F.explode("runs").alias("run"))
    counts = each.groupBy("run").agg(F.count("*").alias("n")).where("n > 1")
    common = F.array_sort(F.collect_list(F.struct("n", "run")))
    return (each.join(counts, "run").groupBy("id", "size")
            .agg(common.alias("common"), (F.sum("n") / F.first("size")).alias("commonness"))
            .withColumn("alone", F.expr("size - size(common)"))
            .withColumn("most", F.expr(f"size - ceil({threshold} * size - 1e-9) + 1 - alone"))
            .select("id", "size", "commonness", "alone",
                    F.expr("slice(common.run, 1, cast(greatest(most, 0) AS int))").alias("rarest")))


def _pairs_with_rare_run(members: DataFrame, rarest: DataFrame, threshold: float) -> DataFrame:
    """Pairs of documents in different groups that may be similar enough."""
    entries = (members.select("id", "root").distinct().join(rarest, "id")
               .select("id", "root", "size", "alone", F.posexplode("rarest").alias("place", "run"))
               .selectExpr("id", "root", "size", "run", "size - alone - place AS rest"))
    # Of two documents in different groups, one is outside the run's largest group. Only those
    # look for partners, so a large group that is linked already is not compared with itself.
    largest = (entries.groupBy("run", "root").agg(F.count("*").alias("n")).groupBy("run")
               .agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots"))
               .where("roots > 1").select("run", "main"))
    outside = (entries.join(largest, "run").where("root != main")
               .selectExpr("run", "id AS a", "root AS root_a", "size AS size_a", "rest AS rest_a"))
    least = threshold / (1 + threshold)
    return (entries.join(outside, "run")
            .where(f"root != root_a AND least(rest, rest_a) >= {least} * (size + size_a) - 1e-9")
            .selectExpr("a", "id AS b"))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: float = SIMILARITY) -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id of its group."""
    docs = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    sketched = _sketched(docs).checkpoint()
    firsts = (sketched.where("copy IS NOT NULL").groupBy("copy")
              .agg(F.min(F.struct("id", "sketches")).alias("x")).select("copy", "x.*"))
    members = firsts.select("id", F.explode("sketches").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = members.join(shared, "bucket").withColumn("root", F.col("id")).checkpoint()
    runs = _aligned_parts(_among(docs, members)).checkpoint()
    members = members.join(runs.select("id", "size", "parity"), "id")

    links = _similar(_pairs_with_leader(members, ["id"], threshold), runs, threshold)
    members = _still_apart(members, links)
    if not members.isEmpty():
        # From here on, only the runs of these documents are needed.
        runs = _among(runs, members).checkpoint()
        rarest = _rarest_runs(runs, threshold).checkpoint()
        ranked = members.join(rarest.selectExpr("id", "-commonness AS rarity"), "id")
        links = links.unionAll(
            _similar(_pairs_with_leader(ranked, ["rarity", "id"], threshold), runs, threshold))
        members = _still_apart(members, links)
        links = links.unionAll(
            _similar(_pairs_with_rare_run(members, rarest, threshold), runs, threshold))
    groups = connected_components(links)

    roots = (firsts.select("copy", F.col("id").alias("first"))
             .join(groups, F.col("first") == groups["node"], "left")
             .select("copy", F.coalesce("root", "first").alias("first")))
    return (sketched.select("id", "copy").join(roots, "copy", "left").groupBy("id")
            .agg(F.coalesce(F.min("first"), "id").alias("class_id"))
            .withColumnRenamed("id", id_col))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that are near-duplicates of a document with a smaller id."""
    name = free_name(docs, "copied_id")
    copies = (group_near_duplicates(docs, id_col, text_col)
              .where(f"class_id != `{id_col}`").select(F.col(id_col).alias(name)))
    return docs.join(copies, docs[id_col] == copies[name], "left_anti")
