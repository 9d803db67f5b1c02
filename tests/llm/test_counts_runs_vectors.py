"""Token counts, repeated stretches and whitened vectors against plain versions of them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tastelens.llm import periodic_runs, token_counts, whitening
from tastelens.llm.queries import summarize_runs

DOCS = "doc_id long, text string, words string, id string"  # with names that operators use


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def model():
    return token_counts.read_vocabulary("piece_bpe_32k.model")


def test_every_prefix_has_the_tokens_that_encoding_it_gives(spark, model):
    rng = random.Random(4)
    alphabet = ["a", "b", " ", "  ", "the", "ing", "\n", ".", "é", "漢", "🎉", "▁", "<s>", "7"]
    texts = [None, "", " ", " " * 70 + "x" + " " * 33, "x" * 150 + "aeiou" * 9, "<s> a </s> <0x0A>"]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(50))) for _ in range(300)]
    processor = SentencePieceProcessor(model_proto=model)
    rows = token_counts.count_tokens(table(spark, texts), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        expected = [len(processor.encode(text[:i])) for i in range(len(text) + 1)]
        assert row.prefix_tokens == expected, text
        assert (row.n_tokens, row.n_bytes) == (expected[-1], len(text.encode()))
    assert token_counts.count_tokens(table(spark, []), model).count() == 0


def test_budget_gives_the_longest_prefix_that_fits(spark, model):
    texts = ["", "internationalisation of hotels", "one two three four five six"]
    counts = token_counts.count_tokens(table(spark, texts), model)
    for budget in (0, 1, 3, 100):
        rows = counts.withColumn("fit", token_counts.characters_within("prefix_tokens", budget))
        for row in rows.collect():
            assert row.fit == max(i for i, n in enumerate(row.prefix_tokens) if n <= budget)


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            elif not s and start is not None:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_words(rng, size, letters):
    words = []
    while len(words) < size:
        part = [rng.randrange(letters) for _ in range(rng.randint(1, 9))]
        words += part * rng.choice([1, 1, 3, 4, 6, 9]) + [rng.randrange(letters + 1)]
    return words


def test_runs_match_a_search_over_all_periods(monkeypatch):
    rng = random.Random(5)
    for trial in range(300):
        monkeypatch.setattr(periodic_runs, "GRID_POINTS", 7 if trial % 3 else 1 << 20)
        texts = [repetitive_words(rng, rng.choice([0, 3, 30, 150]), rng.choice([1, 2, 3, 5]))
                 for _ in range(rng.randint(1, 5))]
        found = periodic_runs.find_runs([np.array(t, np.int64) for t in texts])
        assert [[tuple(r) for r in own.tolist()] for own in found] == [plain_runs(t) for t in texts]


def test_common_beginnings_match_a_plain_comparison():
    rng = random.Random(6)
    for _ in range(40):
        values = [rng.randrange(2) for _ in range(rng.randint(2, 90))] + [9]
        index = periodic_runs.CommonBeginnings(np.array(values))
        a, b = np.triu_indices(len(values), 1)
        expected = [next(i for i in range(len(values)) if values[x + i] != values[y + i])
                    for x, y in zip(a, b)]
        assert index.lengths(a, b).tolist() == expected


def test_repeats_are_collapsed(spark):
    texts = ["go on " * 5 + "and stop", None, "", "no repeats here", "ha " * 7, "x y " * 6]
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(table(spark, texts)).collect()}
    assert [rows[i].collapsed for i in range(6)] == [
        "go on and stop", "", "", "no repeats here", "ha", "x y"]
    assert tuple(rows[0].strongest) == (0, 10, 2) and rows[1].strongest is None
    short = {r.doc_id: r for r in summarize_runs(table(spark, texts)).collect()}
    assert short[0].exponent_milli == 5000 and short[3].exponent_milli is None
    assert short[0].runs_sha256 == hashlib.sha256(b"0,10,2\n").hexdigest()
    assert short[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert summarize_runs(table(spark, [])).count() == 0


def test_whitened_vectors_have_unit_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)  # so that several blocks and tasks take part
    monkeypatch.setattr(whitening, "BLOCKS_A_TASK", 2)
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) + 3
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0]]
    rows = [(i // 2, v, 0) for i, v in enumerate([*vectors.tolist(), *odd])]  # ids occur twice
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row_index int")
    found = whitening.whiten(df, components=3).collect()
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 200)
    expected = centred @ directions[:, :1:-1] / np.sqrt(values[:1:-1])
    got = np.array([r.whitened for r in found])
    assert len(found) == 200
    order = [np.argmin(np.abs(np.abs(expected) - np.abs(g)).sum(axis=1)) for g in got]
    assert sorted(order) == list(range(200))
    assert np.allclose(np.abs(got), np.abs(expected[order]), atol=1e-9)
    assert np.allclose(got.T @ got / 200, np.eye(3), atol=1e-9) and found[0].identity_error < 1e-9
    assert np.allclose(found[0].explained, values[:1:-1] / values.sum())
    deviations = ((200 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [r.deviation for r in found] == deviations[order].tolist()


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whitening.whiten(df).collect() == []
