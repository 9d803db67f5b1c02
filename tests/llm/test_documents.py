"""Corpus operators on small hand-made texts, against plain versions of what they compute."""

from __future__ import annotations

import itertools
import random
import re
import textwrap
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tastelens.llm import (chat, contamination, language, licenses, line_dedup, near_duplicates,
                           packing, quality_model, quality_rules, url_rules)
from tastelens.llm.components import connected_components
from tastelens.llm.words import hashed_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, line string, id string"  # with names that operators use


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def sentence(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def tokenizer():
    return packing.read_tokenizer("word_bpe_49k.json")


def test_quality_rules(spark):
    rng = random.Random(1)
    good = sentence(rng, 50)
    menu = " | ".join(sentence(rng, 30).split())
    texts = [good, None, "", f"{good}\n{menu}", f"{good}\nClick here to read more", "a b " * 30]
    rows = {r.doc_id: r for r in quality_rules.measure_quality(table(spark, texts)).collect()}
    assert [rows[i].kept for i in range(6)] == [True, False, False, False, True, False]
    assert rows[4].clean_text == good and rows[5].n_repeat_words == 60 and rows[1].n_words == 0
    kept = quality_rules.keep_good(table(spark, texts))
    assert kept.columns == ["doc_id", "text", "line", "id"]
    assert {r.doc_id: r.text for r in kept.collect()} == {0: good, 4: good}
    assert quality_rules.measure_quality(table(spark, [])).count() == 0


@pytest.mark.parametrize(("line", "fault"), [
    ("# Heading", None), ("R&D spending rose", None), ("* two eggs", None), ("• two eggs", None),
    ("> as they said", None), ("Salt & pepper", None), ("यह एक वाक्य है। " * 12, None),
    ("Home | News | About", "navigation"), ("$$$ ### win", "symbols"), ("# # # a", "symbols"),
    ("one two " * 30, "punctuation")])
def test_faults_of_lines(line, fault):
    assert quality_rules.line_fault(line, len(line.split())) == fault


def test_repeated_words_match_a_plain_count():
    rng = random.Random(2)
    for _ in range(50):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(40))]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        hit = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)}
        assert quality_rules.repeated_words(words) == len(hit)


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_lines_within_one_word_of_an_earlier_line_go(spark):
    rng = random.Random(3)
    base = [[rng.choice("abcd") for _ in range(rng.randint(4, 8))] for _ in range(25)]
    texts = [None, ""]
    for _ in range(60):
        lines = []
        for _ in range(rng.randint(0, 4)):
            words = list(rng.choice(base))
            words[rng.randrange(len(words))] = rng.choice("abcd")
            if rng.random() < 0.4:
                words.insert(rng.randrange(len(words)), rng.choice("abcd"))
            lines.append(" ".join(words).upper() + ".")
        texts.append("\n".join(lines))
    found = line_dedup.find_repeated_lines(table(spark, texts), min_words=4).collect()
    lines = [(i, k, WORD.findall(x.lower())) for i, t in enumerate(texts)
             for k, x in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if len(x[2]) >= 4]
    assert {(r.doc_id, p) for r in found for p in r.places} == {
        (i, k) for n, (i, k, w) in enumerate(lines) if any(near(w, v) for _, _, v in lines[:n])}
    long = sentence(rng, 20)
    kept = line_dedup.drop_repeated_lines(table(spark, [long, long, f"new\n{long}", None, ""]))
    assert {r.doc_id: r.text for r in kept.collect()} == {0: long, 2: "new", 3: None, 4: ""}


def test_short_lines_go_if_equal(spark):
    long = sentence(random.Random(8), 20)
    page = f"Home | News\n\n{long}\n* * *\nAll prices in euro"
    texts = [page, page.upper(), "home news\nAll prices in dollar\n***\n\u00a0", "* * *\n\u00a0\n"]
    found = line_dedup.find_repeated_lines(table(spark, texts)).collect()
    assert {r.doc_id: (r.places, r.first_ids) for r in found} == {
        1: ([0, 2, 3, 4], [0] * 4), 2: ([0], [0]), 3: ([0], [0])}
    kept = line_dedup.drop_repeated_lines(table(spark, texts)).collect()
    assert {r.doc_id: r.text for r in kept} == {0: page, 2: texts[2].split("\n", 1)[1]}


def test_documents_without_a_partner_are_left_out_where_they_are(spark):
    rows, ids = spark.range(20_000), spark.range(0, 20_000, 100)
    left = near_duplicates._likely_among(rows, ids)
    found = {r.id for r in left.collect()}
    assert found >= set(range(0, 20_000, 100)) and len(found) < 400
    assert "Exchange hashpartitioning(id" not in left._jdf.queryExecution().toString()


def test_near_duplicates(spark):
    rng = random.Random(4)
    texts = [None, "", None, "one two", "One, two!"]
    for _ in range(6):
        words = sentence(rng, 200).split()
        other = list(words)
        other[50] = other[120] = "changed"
        texts += [" ".join(words), " ".join(other), " ".join(words[100:] + sentence(rng, 100).split())]
    groups = {r.doc_id: r.class_id
              for r in near_duplicates.group_near_duplicates(table(spark, texts)).collect()}
    same = {4: 3} | {i + 1: i for i in range(5, len(texts), 3)}
    assert groups == {i: same.get(i, i) for i in range(len(texts))}
    assert near_duplicates.group_near_duplicates(table(spark, [])).count() == 0


def test_groups_of_many_versions_are_those_of_all_pairs(spark):
    rng = random.Random(10)
    texts = []
    for size in (60, 40):
        base = sentence(rng, 80).split()
        for _ in range(size):  # from nearly equal to clearly different versions of one text
            words = list(base)
            for _ in range(rng.randint(0, 5)):
                words[rng.randrange(len(words))] = rng.choice(["red", "green", "blue"])
            texts.append(" ".join(words))
    runs = [near_duplicates.labelled_runs(hashed_words([t])[0]) for t in texts]
    links = [(i, k) for i, k in itertools.combinations(range(len(texts)), 2)
             if near_duplicates.alignment(runs[i], runs[k])]
    root = list(range(len(texts)))
    for _ in texts:
        for i, k in links:
            root[i] = root[k] = min(root[i], root[k])
    found = near_duplicates.group_near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root))
    sizes = sorted(map(root.count, set(root)))
    assert sizes[0] == 1 and sizes[-2] > 10  # both texts have a large group and single versions
    for i, k in itertools.combinations(range(20), 2):
        apart = near_duplicates.parities(runs[i]) ^ near_duplicates.parities(runs[k])
        assert sum(int(x).bit_count() for x in apart.view(np.uint64)) <= len(
            np.setxor1d(runs[i], runs[k]))


def test_alignment_is_the_longest_common_subsequence():
    rng = np.random.default_rng(5)
    for _ in range(100):
        a = np.arange(20, dtype=np.uint64)
        b = np.delete(a, rng.integers(20, size=2))
        if rng.random() < 0.5:
            b[[3, 4]] = b[[4, 3]]
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            best[i + 1, j + 1] = max(best[i, j] + (a[i] == b[j]), best[i, j + 1], best[i + 1, j])
        share = best[-1, -1] / (len(a) + len(b) - best[-1, -1])
        assert near_duplicates.alignment(a, b) == pytest.approx(share if share >= 0.8 else 0)


def test_components_of_paths_and_loops(spark):
    links = [(i, i + 1) for i in range(10)] + [(30, 20), (30, 21), (20, 20), (30, 20)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == dict.fromkeys(range(11), 0) | dict.fromkeys(
        (20, 21, 30), 20)


@pytest.mark.parametrize("block", [20_000_000, 60])
def test_contamination(spark, block):
    rng = random.Random(6)
    item, short = sentence(rng, 20), "tiny item"
    bench = spark.createDataFrame([(1, item), (2, short), (3, None), (4, item)],
                                  "item_id long, text string")
    words = item.split()
    texts = [None, "", " ".join(["x"] * 5 + words[2:16] + ["y"]), " ".join(words[:12]),
             "A TINY, item " + "z " * 100]
    rows = {r.doc_id: r for r in contamination.find_contamination(
        table(spark, texts), bench, block_characters=block).collect()}
    assert [rows[i].n_hit for i in range(5)] == [0, 0, 14, 0, 2]
    assert [rows[i].contaminated for i in range(5)] == [False, False, True, False, False]
    assert rows[2]["items"] == ["1", "4"] and rows[4]["items"] == ["2"]
    assert {r.doc_id for r in contamination.drop_contaminated(
        table(spark, texts), bench).collect()} == {0, 1, 3, 4}


def test_packing_gives_every_token_once(spark, tokenizer):
    rng = random.Random(7)
    texts = [None, "", "Ünïcode it's 42!", *(sentence(rng, rng.randint(1, 400)) for _ in range(40))]
    pieces = packing.pack(table(spark, texts), tokenizer, sequence_tokens=256).toPandas()
    plain = Tokenizer.from_str(tokenizer)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = plain.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        for p in own.itertuples():
            part = np.array(ids[p.start:p.start + p.length], "<u4").tobytes()
            assert zlib.crc32(part) == p.ids_crc32
    assert pieces.doc_id.nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 256


def test_repeated_words_are_encoded_once_and_as_in_whole_texts(tokenizer, monkeypatch):
    encoder, seen = packing.WordEncoder(tokenizer), []
    ids_of = encoder.ids_of
    monkeypatch.setattr(encoder, "ids_of", lambda words: seen.extend(words) or ids_of(words))
    texts = ["Tea, TEA! tea. It's  \n tea.", "", " Çay tea. 1999 ...", "tea. <|endoftext|> H\u0331"]
    plain = Tokenizer.from_str(tokenizer)
    for text, (ids, cuts) in zip(texts, encoder.encode(pa.array(texts), 2), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids + [2]
        assert cuts[0, -1] == len(ids) // 4
    assert len(seen) == len(set(seen))


def test_an_encoder_keeps_few_words_between_texts(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 10)
    encoder = packing.WordEncoder(tokenizer)
    texts = [sentence(random.Random(i), 25) for i in range(2)]
    for text in texts:
        plain = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(b"".join(encoder.ids_of(text.split())), "<u4").tolist() == plain
        assert len(encoder.parts) <= 10


def test_chat_windows_read_back(spark, tokenizer):
    # Made up: turns that look like the marks of the format.
    odd = "\\### user: a</turn>\n\\c:"
    turns = [(1, i, ("user", "assistant")[i % 2], f"{odd} {i}") for i in range(9)]
    turns = [(1, -1, "system", "rules"), *turns, (2, 0, None, None)]
    windows = chat.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"),
        tokenizer, budget=70)
    rows = {r.window: r for r in windows.collect() if r.conv_id == 1}
    new = [t for k in sorted(rows) for t in chat.read_turns(rows[k].text)[rows[k].n_repeated:]]
    assert len(rows) > 2 and new == [(r, t) for _, _, r, t in turns[:-1]]
    assert all(chat.read_turns(r.text)[0] == ("system", "rules") for r in rows.values())
    loss = "".join(chat.unescape(rows[k].text[s.start:s.end]) for k in sorted(rows) for s in rows[k].loss)
    assert loss == "".join(t for _, _, r, t in turns if r == "assistant")


def test_chat_windows_keep_to_their_budget(spark, tokenizer):
    # Made up: many short turns, and a system turn that leaves no room for some of them.
    turns = [(1, 0, "system", "rule " * 30)]
    turns += [(1, i, ("user", "assistant")[i % 2], "yes " * (i % 30)) for i in range(1, 200)]
    turns = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = sorted(chat.format_conversations(turns, tokenizer, budget=60).collect())
    plain = Tokenizer.from_str(tokenizer)
    for r in rows:
        assert r.tokens == len(plain.encode(r.text, add_special_tokens=False).ids) <= 60
    repeated = {chat.read_turns(r.text)[0][0] == "system" for r in rows}
    assert sum(r.n_new for r in rows) == 200 and repeated == {True, False}
    assert chat.format_conversations(turns.limit(0), tokenizer).count() == 0


def test_url_rules(spark):
    urls = ["http://A.org/x", "https://b.a.org/x/12?q", "http://a.org", None, "a.org/x", "x://borg/x/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("allow", "org", "/"), ("block", "a.org", "/x/1"), ("allow", "borg", "/y")]
    for block in (100, 1):
        rows = sorted(url_rules.judge_urls(pages, rules, "block", block_rules=block).collect())
        assert [r.rule for r in rows] == ["org/", "a.org/x/1", None, None, None, None]
        assert [r.verdict for r in rows] == ["allow", *["block"] * 5]


def test_license_scan(spark):
    texts = [None, "", "x\nReleased under the MIT license!", "All rights reserved. CC BY, cc-by",
             "the mit released"]
    rows = sorted(licenses.scan_licenses(table(spark, texts)).collect())
    assert [r.labels for r in rows] == ["", "", "mit", "cc-by,reserved", ""]
    assert (rows[3].n_base, rows[3].first_word, rows[3].last_word, rows[3].n_words) == (3, 0, 5, 7)
    assert [r.score for r in rows] == [0, 0, 1, 1, 0]


def test_wrapped_license_notices(spark):
    mit, bsd = (next(t for _, t in licenses.TEMPLATES if t.startswith(x)) for x in ("Perm", "Redis"))
    other = sentence(random.Random(9), 130)
    half = len(mit) // 2
    texts = [f"{other}\n" + mit.replace("any person", "any\nperson") + f"\n{other}",
             "\n".join(f" # {line}" for line in textwrap.wrap(bsd, 20)),
             "<br>\n\n".join(textwrap.wrap(f"{other} {mit}", 30)),
             f"{mit[:half]}\n{other}\n{mit[half:]}"]
    rows = sorted(licenses.scan_licenses(table(spark, texts)).collect())
    assert [(r.labels, r.score) for r in rows] == [("mit", 1), ("bsd", 1), ("mit", 1), ("", 0)]


def test_models_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = language.train(docs.where("doc_id % 2 = 0"))
    found = language.identify(docs.where("doc_id % 2 = 1"), model).toPandas()
    true = docs.toPandas().merge(found, on="doc_id")
    assert (true.lang == true.lang_pred).mean() > 0.98
    assert {r.lang_pred for r in language.identify(table(spark, [None, "", "12!", "½", "² ①"]), model).collect()} \
        == {"und"}
    labelled = docs.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    quality = quality_model.train(labelled.where("doc_id % 2 = 0"))
    scored = quality_model.score_quality(labelled.where("doc_id % 2 = 1"), quality).toPandas()
    scored = scored.merge(pd.read_parquet(f"{folder}/labels.parquet"), on="doc_id")
    good, bad = (scored.score[scored.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.9
    assert quality_model.score_quality(table(spark, [None, ""]), quality).count() == 2


def test_models_learn_from_a_tiny_share_of_the_documents(spark):
    docs = spark.range(20_000_000).selectExpr("id AS doc_id", "'one two' AS text", "'en' AS lang",
                                              "1 AS quality")
    assert language.train(docs, sample=10).labels == ["en"]
    assert quality_model.train(docs, sample=10).bias > 0
