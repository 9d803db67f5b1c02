"""Tokens, cleaning, lengths, lexicon sentiment and TF-IDF on hand-built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tastelens.operators import text
from tastelens.session import new_output_path
from tastelens.sources.tables import HOTEL_REVIEWS


def _words(spark):
    stop = spark.createDataFrame([(w,) for w in ["the", "were", "not", "a", "but", "very"]],
                                 "word string")
    tags = spark.createDataFrame([("clean", "JJ"), ("rooms", "NNS"), ("stayed", "VBD")],
                                 "token string, tag string")
    lemmas = spark.createDataFrame([("rooms", "n", "room"), ("stayed", "v", "stay"),
                                    ("stayed", "n", "stayed-noun")],
                                   "token string, word_class string, lemma string")
    return stop, tags, lemmas


def _reviews(spark, rows):
    return spark.createDataFrame(rows, "review_id long, review_title string, review_text string")


def test_tokens_split_on_space_only_and_strip_edge_punctuation(spark):
    df = _reviews(spark, [(1, None, "Room 12b, wi-fi..."), (2, "Tab\there", "Üble NACHT!"),
                          (3, None, None)])
    got = {r["review_id"]: (r["review"], r["tokens"])
           for r in text.with_tokens(df).collect()}
    assert got[1] == ("Room 12b, wi-fi...", ["room", "wi-fi"])
    assert got[2] == ("Tab\there Üble NACHT!", ["tab\there", "üble", "nacht"])
    assert got[3] == ("", [])


def _with_unused_rows(spark, table, unused):
    """The table with so many more rows, which no text uses."""
    more = spark.range(unused).select(*[
        F.concat(F.lit("unused"), "id").alias(c) if i == 0 else F.lit(table.first()[c]).alias(c)
        for i, c in enumerate(table.columns)])
    return table.unionByName(more)


@pytest.mark.parametrize("unused", [0, 30_000])
def test_clean_text_with_small_and_large_word_tables(spark, unused):
    df = _reviews(spark, [(1, None, "The rooms were NOT clean!!"),
                          (2, "A", "x we stayed stayed"), (3, None, ""), (4, None, None)])
    tables = [_with_unused_rows(spark, t, unused) for t in _words(spark)]
    out = {r["review_id"]: r["review_clean"]
           for r in text.with_clean_text(df, *tables).collect()}
    assert out == {1: "room clean", 2: "we stay stay", 3: "", 4: ""}


def test_punctuation_before_a_final_line_break_is_not_at_the_end(spark):
    df = _reviews(spark, [(1, None, "too. far too.\n")])
    assert text.with_tokens(df).first()["tokens"] == ["too", "far", "too.\n"]


def test_length_features_of_empty_cleaned_text(spark):
    df = spark.createDataFrame([(1, "", None), (2, "room clean", "a  b")],
                               "review_id long, review_clean string, review_text string")
    out = {r["review_id"]: r for r in text.length_features(df).collect()}
    assert (out[1]["nb_chars"], out[1]["nb_words"], out[1]["word_count"]) == (0, 1, None)
    assert (out[2]["nb_chars"], out[2]["nb_words"], out[2]["word_count"]) == (10, 2, 3)


def _lexicon(spark):
    return spark.createDataFrame(
        [("small", -3.0, "valence"), ("great", 3.1, "valence"), ("very", 0.293, "booster"),
         ("not", -0.74, "negator"), ("but", 0.5, "contrast"), ("bad", -2.5, "valence")],
        "word string, valence double, kind string")


def _vader(words, lex):
    """Straightforward per-token reference of the sentiment rules."""
    vals, kinds = [], []
    for w in words:
        v, k = lex.get(w, (0.0, "none"))
        vals.append(v)
        kinds.append(k)
    contrast = kinds.index("contrast") if "contrast" in kinds else None
    out = []
    for i, (v, k) in enumerate(zip(vals, kinds)):
        base = v if k == "valence" else 0.0
        if base == 0:
            out.append(0.0)
            continue
        boost, neg = 0.0, 0
        for d, decay in zip((1, 2, 3), (1.0, 0.95, 0.9)):
            j = i - d
            if j < 0:
                continue
            if kinds[j] == "booster":
                boost += vals[j] * decay
            if kinds[j] == "negator":
                neg += 1
        adj = (base + math.copysign(1, base) * boost) * (-0.74) ** neg
        if contrast is not None:
            adj *= 0.5 if i < contrast else (1.5 if i > contrast else 1.0)
        out.append(adj)
    if not out:
        return 0.0, 0.0, 0.0, 0.0
    s = sum(out)
    p = sum(v + 1 for v in out if v > 0)
    n = sum(1 - v for v in out if v < 0)
    z = sum(1 for v in out if v == 0)
    t = p + n + z
    return round(n / t, 3), round(z / t, 3), round(p / t, 3), round(s / math.sqrt(s * s + 15), 4)


TEXTS = ["small room", "very great stay but not great breakfast", "", "bad bad very very great",
         "nothing here", "not very bad but great not great very"]


@pytest.mark.parametrize("unused", [0, 30_000])
def test_sentiment_matches_per_token_reference(spark, unused):
    lex_df = _with_unused_rows(spark, _lexicon(spark), unused)
    lex = {r["word"]: (r["valence"], r["kind"]) for r in lex_df.collect()}
    df = spark.createDataFrame(list(enumerate(TEXTS)), "review_id long, review_clean string")
    got = {r["review_id"]: (r["neg"], r["neu"], r["pos"], r["compound"])
           for r in text.with_sentiment(df, lex_df).collect()}
    for i, t in enumerate(TEXTS):
        expected = _vader([w for w in t.split(" ") if w], lex)
        assert got[i] == pytest.approx(expected, abs=1e-9), t
    assert got[0] == pytest.approx((0.8, 0.2, 0.0, -0.6124))


def test_tfidf_hand_case(spark):
    df = spark.createDataFrame([(1, "aa bb"), (2, "aa")], "review_id long, review_clean string")
    vocab = text.term_vocabulary(df, min_df=1)
    got = {(r["review_id"], r["term"]): r["tfidf"]
           for r in text.tfidf_weights(df, vocab).collect()}
    assert got[(1, "aa")] == pytest.approx(0.579739, abs=1e-6)
    assert got[(1, "bb")] == pytest.approx(0.814802, abs=1e-6)
    assert got[(2, "aa")] == pytest.approx(1.0)


def test_tfidf_terms_are_unicode_runs_and_rows_have_unit_norm(spark):
    rows = [(i, f"wi-fi café naïve x {'café' if i % 2 else 'spa'}") for i in range(12)]
    df = spark.createDataFrame(rows, "review_id long, review_clean string")
    vocab = text.term_vocabulary(df, min_df=10)
    assert sorted(r["term"] for r in vocab.collect()) == ["café", "fi", "naïve", "wi"]
    weights = text.tfidf_weights(df, vocab)
    norms = weights.groupBy("review_id").agg(F.sum(F.col("tfidf") ** 2).alias("n")).collect()
    assert all(r["n"] == pytest.approx(1.0) for r in norms)


def test_term_frequencies_rank_ties_by_token(spark):
    df = spark.createDataFrame([(1, "b a c"), (2, "a b"), (3, "")],
                               "review_id long, review_clean string")
    got = [(r["rank"], r["token"], r["count"]) for r in text.term_frequencies(df, k=2).collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_lexicon_merge_upserts_overrides(spark):
    overrides = spark.createDataFrame([("small", -3.0), ("bed bug", -6.6)],
                                      "entry string, valence double")
    merged = {r["word"]: r for r in text.merge_lexicon(_lexicon(spark), overrides).collect()}
    assert merged["small"]["overridden"] and merged["small"]["valence"] == -3.0
    assert merged["bed bug"]["kind"] == "valence" and merged["bed bug"]["valence"] == -6.6
    assert not merged["great"]["overridden"] and merged["very"]["kind"] == "booster"


def test_override_valence_replaces_lexicon_valence(spark):
    lexicon = spark.createDataFrame([("small", 1.0, "valence"), ("good", 1.9, "valence")],
                                    "word string, valence double, kind string")
    overrides = spark.createDataFrame([("small", -3.0), ("bed bug", -6.6)],
                                      "entry string, valence double")
    merged = text.merge_lexicon(lexicon, overrides).select("word", "valence", "kind")
    df = spark.createDataFrame([(1, "small"), (2, "good"), (3, "bed bug")],
                               "review_id long, review_clean string")
    got = {r["review_id"]: r["compound"] for r in text.with_sentiment(df, merged).collect()}
    assert got[1] == pytest.approx(round(-3.0 / math.sqrt(9.0 + 15.0), 4))
    assert got[2] == pytest.approx(round(1.9 / math.sqrt(1.9 ** 2 + 15.0), 4))
    # A two-word override never matches single tokens.
    assert got[3] == 0.0


def test_sentiment_with_overrides_moves_only_reviews_holding_an_override(spark, data_root):
    from tastelens.plans import text as text_plan
    folder = str(data_root / "sf0.001")
    out = text_plan.review_sentiment_with_overrides(spark, folder)
    cleaned = text_plan.cleaned_reviews(spark, folder).select("review_id", "review_clean")
    entries = {r["entry"] for r in spark.read.parquet(
        f"{folder}/lexicon_overrides.parquet").collect()}
    rows = out.join(cleaned, "review_id").collect()
    assert len(rows) == cleaned.count()
    for r in rows:
        if not entries & set((r["review_clean"] or "").split(" ")):
            assert r["compound"] == r["compound_plain"]


def test_reviews_are_shuffled_once_and_their_words_never(spark):
    reviews = spark.range(5).selectExpr("id AS review_id", "'Good' AS review_title",
                                        "'the clean room' AS review_text")
    cleaned = text.with_clean_text(
        reviews, spark.sql("SELECT 'the' AS word"), spark.sql("SELECT 'rooms' AS token, 'NNS' AS tag"),
        spark.sql("SELECT 'rooms' AS token, 'n' AS word_class, 'room' AS lemma"))
    scored = text.with_sentiment(
        cleaned, spark.sql("SELECT 'good' AS word, 2.0D AS valence, 'valence' AS kind"))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(review_id#") == 1
    assert {r["review_clean"] for r in scored.collect()} == {"good clean room"}


def test_deduplicated_texts_are_scored_without_another_shuffle(spark, monkeypatch):
    from tastelens.plans import text as jobs
    # Made-up reviews, some repeated or without an id, text, title or rating.
    rows = [(1, 0, "Great", "the rooms were not small", 5.0), (2, 1, None, "the rooms were not small", 1.0),
            (3, 0, "Bad", None, 2.0), (4, 0, None, None, 4.0), (None, 0, "Great", "no id", 4.0),
            (5, 0, None, "", 3.0), (6, 0, "But", "very bad", 1.0), (6, 0, "But", "very bad", 1.0),
            (6, 0, "Great", "great but small", 2.0), (7, None, "A", "very small", 2.0), (8, 0, "x", "great", 4.0)]
    folder = new_output_path(spark, "sentiment_test")
    reviews = spark.createDataFrame(
        rows, "review_id long, hotel_id long, review_title string, review_text string, review_rating double")
    reviews.select("*", F.lit(4.0).alias("average_rating"), *[
        F.lit(None).cast(f.dataType).alias(f.name) for f in HOTEL_REVIEWS
        if f.name not in [*reviews.columns, "average_rating"]]).write.parquet(folder + "/hotel_reviews.parquet")
    stop, tags, lemmas = _words(spark)
    words = {"stop_words": stop, "word_tags": tags, "lemmas": lemmas, "sentiment_lexicon": _lexicon(spark)}
    monkeypatch.setattr(jobs, "word_tables", lambda *_: words)

    density = jobs.sentiment_density(spark, folder)
    assert "hashpartitioning(review_id" not in density._jdf.queryExecution().executedPlan().toString()
    assert {r["bad"] for r in density.collect()} == {0, 1}
    found = sorted(jobs.sentiment_frame(spark, folder).collect(), key=str)
    spread = jobs.score_reviews(jobs.review_texts(spark, folder), words)
    assert found == sorted(spread.collect(), key=str) and len(found) == 7
    monkeypatch.setattr(text, "MOST_WORDS_SENT", 0)  # as if the word tables were large
    joined = jobs.sentiment_frame(spark, folder).where("review_id <> 6").collect()  # 6 comes with two texts
    assert sorted(joined, key=str) == [r for r in found if r["review_id"] != 6]


def test_review_sentiment_moves_texts_only_to_deduplicate_them(spark, data_root):
    from tastelens.plans.text import review_sentiment
    plan = review_sentiment(spark, str(data_root / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Exchange hashpartitioning(review_text#") == 1


def test_words_are_looked_up_in_tasks_as_they_are_joined(spark, monkeypatch):
    reviews = _reviews(spark, [
        (1, "GREAT", "the rooms, 'were' not very small... but great"), (2, None, "Zimmer 12b — Üble NACHT! x"),
        (3, None, None), (4, "a", "great  great small\nstayed stayed wi-fi"), (5, "not", "very very not bad")])

    def rows():
        cleaned = text.with_clean_text(reviews, *_words(spark))
        scored = text.with_sentiment(cleaned, _lexicon(spark))
        vocabulary = text.term_vocabulary(scored, min_df=1)
        found = text.with_terms(scored, vocabulary).orderBy("review_id")
        plan = found._jdf.queryExecution().executedPlan().toString()
        weights = text.tfidf_weights(scored, vocabulary).orderBy("review_id", "term").collect()
        return plan.count("Generate "), found.collect(), weights

    looked_up = rows()
    monkeypatch.setattr(text, "MOST_WORDS_SENT", 0)
    joined = rows()
    assert looked_up[0] == 0 < joined[0]
    for one, other in zip(looked_up[1], joined[1], strict=True):
        assert one["terms"] == pytest.approx(other["terms"])
        assert [v for k, v in one.asDict().items() if k != "terms"] == [
            v for k, v in other.asDict().items() if k != "terms"]
    assert [r[:2] for r in looked_up[2]] == [r[:2] for r in joined[2]]
    assert [r[2] for r in looked_up[2]] == pytest.approx([r[2] for r in joined[2]])
