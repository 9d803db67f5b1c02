"""Review text features: tokens, cleaned text, lengths, lexicon sentiment, TF-IDF.

Word tables (stop words, part-of-speech tags, lemmas, the sentiment lexicon, the vocabulary) may
have any size. One of up to ``MOST_WORDS_SENT`` words is sent to all tasks, which look up the words
of each review there and never take it apart. For larger ones, reviews become rows of (review,
position, token), which are joined with the table and put together again by review. Reviews are
partitioned by id before that, so that their many words need not be shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ASCII punctuation stripped from token ends: Java's \p{Punct} is exactly
# !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~,
# and \z, unlike $, does not match before a final line break.
EDGE_PUNCT = r"^\p{Punct}+|\p{Punct}+\z"
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Sentiment rules: booster weight by distance 1, 2, 3 before a word; negation factor;
# scale of valences before and after the first contrast word; compound normaliser.
BOOSTER_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
CONTRAST_BEFORE, CONTRAST_AFTER = 0.5, 1.5
COMPOUND_ALPHA = 15.0

MOST_WORDS_SENT = 200_000


def _sent_words(table: DataFrame) -> dict | None:
    """The rows of a word table by its first column; None if they are too many for every task."""
    rows = table.limit(MOST_WORDS_SENT + 1).toArrow()
    if len(rows) > MOST_WORDS_SENT:
        return None
    words, *values = (column.to_pylist() for column in rows.columns)
    return dict(zip(words, values[0] if len(values) == 1 else zip(*values)))


# --- composing and tokenising -------------------------------------------------

def compose_review(title: Column, text: Column) -> Column:
    """Title, a space, then the text; a missing part is left out; both missing give ''."""
    return F.concat_ws(" ", title, text)


def tokenize(review: Column) -> Column:
    """Lower-case, split on the space character, strip edge punctuation, drop tokens
    with a decimal digit and empty tokens. Order and repeats are kept."""
    pieces = F.transform(F.split(F.lower(review), " ", -1),
                         lambda t: F.regexp_replace(t, EDGE_PUNCT, ""))
    return F.filter(pieces, lambda t: (F.length(t) > 0) & ~t.rlike(r"\p{Nd}"))


def split_words(text: Column) -> Column:
    """Non-empty pieces of ``text`` split on single spaces."""
    return F.filter(F.split(text, " ", -1), lambda t: F.length(t) > 0)


def piece_count(text: Column) -> Column:
    """Pieces of ``text`` split on single spaces ('' gives 1); NULL stays NULL."""
    return F.when(text.isNotNull(), F.size(F.split(text, " ", -1))).cast("long")


def word_class(tag: Column) -> Column:
    """WordNet class of a part-of-speech tag: J→a, V→v, R→r, anything else n."""
    return (F.when(tag.startswith("J"), "a").when(tag.startswith("V"), "v")
            .when(tag.startswith("R"), "r").otherwise("n"))


# --- cleaning --------------------------------------------------------------

def cleaning_table(stop_words: DataFrame, tags: DataFrame, lemmas: DataFrame) -> DataFrame:
    """(token, clean) of every token that a word table changes; NULL if it is left out.

    A token takes the lemma of its word class; tokens without a tag are nouns.
    """
    stops = stop_words.select(F.col("word").alias("token"), F.lit(True).alias("stop")).distinct()
    classes = tags.groupBy("token").agg(F.first("tag").alias("tag"))
    lemma = (lemmas.groupBy("token", "word_class").agg(F.first("lemma").alias("lemma"))
             .join(classes, "token", "left")
             .where(F.col("word_class") == word_class(F.coalesce("tag", F.lit("NN"))))
             .select("token", "lemma"))
    listed = stops.join(lemma, "token", "full_outer")
    kept = F.col("stop").isNull() & (F.length("lemma") > 1)
    return listed.select("token", F.when(kept, F.col("lemma")).alias("clean"))


def _word_rows(df: DataFrame, words: Column, id_col: str) -> DataFrame:
    """One row per word, with its ``pos``; the first of a review also holds the review as ``_row``."""
    rows = df.where(F.col(id_col).isNotNull()).select(
        id_col, F.struct(*df.columns).alias("_row"), F.posexplode_outer(words).alias("pos", "word"))
    first = F.coalesce("pos", F.lit(0)) == 0
    return rows.withColumn("_row", F.when(first, F.col("_row")))


def _regrouped(rows: DataFrame, id_col: str, columns: list[str], **values: Column) -> DataFrame:
    """The reviews of :func:`_word_rows` with arrays of ``values`` in the order of ``pos``; words
    with a NULL are left out."""
    entry = F.struct("pos", *[v.alias(name) for name, v in values.items()])
    present = F.col("pos").isNotNull()
    for value in values.values():
        present = present & value.isNotNull()
    grouped = rows.groupBy(id_col).agg(
        F.first("_row", ignorenulls=True).alias("_row"),
        F.array_sort(F.collect_list(F.when(present, entry))).alias("_entries"))
    # The id stays the grouping column, by which the rows are partitioned.
    return grouped.select(*[id_col if c == id_col else F.col("_row")[c].alias(c) for c in columns],
                          *[F.col("_entries")[name].alias(name) for name in values])


class _CleanPieces(dict):
    """What each piece of text between two spaces turns into, worked out when first met."""

    def __init__(self, changed: dict[str, str | None]):
        super().__init__()
        self.changed = changed

    def __missing__(self, piece: str) -> str | None:
        token = piece.strip(string.punctuation)
        clean = None
        if token and not re.search(r"\d", token):
            clean = self.changed.get(token, token if len(token) > 1 else None)
        self[piece] = clean
        return clean


def _cleaned(review: Column, changed: dict[str, str | None]) -> Column:
    """Cleaned text of a review, given what the word tables change (see :func:`cleaning_table`)."""
    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        pieces = _CleanPieces(changed)
        return pa.array([" ".join(filter(None, map(pieces.__getitem__, text.split(" "))))
                         for text in texts.to_pylist()], pa.string())

    return clean(F.lower(review))


def _review() -> Column:
    return compose_review(F.col("review_title"), F.col("review_text"))


def with_tokens(reviews: DataFrame) -> DataFrame:
    """Add ``review`` (title and text) and its ``tokens``."""
    return reviews.withColumn("review", _review()).withColumn("tokens", tokenize(F.col("review")))


def with_clean_text(reviews: DataFrame, stop_words: DataFrame, tags: DataFrame,
                    lemmas: DataFrame, id_col: str = "review_id", spread: bool = True) -> DataFrame:
    """Add ``review``, ``tokens`` and ``review_clean`` to every review; ids must be unique.

    Without ``spread``, reviews stay in the tasks they are in, if the word tables are sent there.
    """
    reviews = reviews.where(F.col(id_col).isNotNull())
    table = cleaning_table(stop_words, tags, lemmas)
    changed = _sent_words(table)
    if spread or changed is None:
        # Whole reviews are shuffled once, which spreads the work and spares their many words.
        reviews = reviews.repartition(id_col)
    if changed is not None:
        return with_tokens(reviews).withColumn("review_clean", _cleaned(_review(), changed))
    rows = _word_rows(reviews, tokenize(_review()), id_col)
    changed = table.select(F.col("token").alias("word"), "clean", F.lit(True).alias("listed"))
    word = F.when(F.col("listed"), F.col("clean")).when(F.length("word") > 1, F.col("word"))
    cleaned = _regrouped(rows.join(changed, "word", "left"), id_col, reviews.columns, _words=word)
    return with_tokens(cleaned).withColumn("review_clean", F.array_join("_words", " ")).drop("_words")


def length_features(df: DataFrame) -> DataFrame:
    """``nb_chars`` and ``nb_words`` of ``review_clean``; ``word_count`` of the raw text."""
    return df.withColumns({
        "nb_chars": F.length("review_clean").cast("long"),
        "nb_words": piece_count(F.col("review_clean")),
        "word_count": piece_count(F.col("review_text")),
    })


# --- sentiment ---------------------------------------------------------------

def merge_lexicon(lexicon: DataFrame, overrides: DataFrame) -> DataFrame:
    """Upsert override valences into the lexicon (full outer join on the word)."""
    o = overrides.select(F.col("entry").alias("word"), F.col("valence").alias("o_valence"))
    merged = lexicon.join(o, "word", "full_outer")
    return merged.select(
        "word", F.coalesce("o_valence", "valence").alias("valence"),
        F.coalesce("kind", F.lit("valence")).alias("kind"),
        F.col("o_valence").isNotNull().alias("overridden"))


def _score_tokens(df: DataFrame, vals_col: str, kinds_col: str) -> DataFrame:
    """Add ``_val``: each token's valence after boosters, negators and the contrast rule.

    Neighbours come from copies of the arrays shifted by one to three places, so every
    review costs time linear in its length.
    """
    k, v = F.col(kinds_col), F.col(vals_col)
    n = F.size(k)

    def shift(arr, d, cast):
        return F.concat(F.array_repeat(F.lit(None).cast(cast), F.least(n, F.lit(d))),
                        F.slice(arr, 1, F.greatest(n - d, F.lit(0))))

    shifted = df.withColumns({
        **{f"_k{d}": shift(k, d, "string") for d in (1, 2, 3)},
        **{f"_v{d}": shift(v, d, "double") for d in (1, 2, 3)},
        "_contrast": F.array_position(k, "contrast"),
    })
    zipped = F.arrays_zip(F.col(vals_col).alias("v"), F.col(kinds_col).alias("k"),
                          *[F.col(f"_{c}{d}").alias(f"{c}{d}") for d in (1, 2, 3)
                            for c in ("k", "v")])

    def one(t, i):
        base = F.when(t["k"] == "valence", t["v"]).otherwise(F.lit(0.0))
        boost = F.lit(0.0)
        negations = F.lit(0)
        for d, decay in zip((1, 2, 3), BOOSTER_DECAY):
            kd, vd = t[f"k{d}"], t[f"v{d}"]
            boost = boost + F.when(kd == "booster", vd * decay).otherwise(F.lit(0.0))
            negations = negations + F.when(kd == "negator", 1).otherwise(0)
        adjusted = (base + F.signum(base) * boost) * F.pow(F.lit(NEGATION_FACTOR), negations)
        c = F.col("_contrast")
        scale = (F.when(c == 0, F.lit(1.0)).when(i + 1 < c, F.lit(CONTRAST_BEFORE))
                 .when(i + 1 > c, F.lit(CONTRAST_AFTER)).otherwise(F.lit(1.0)))
        return F.when(base != 0, adjusted * scale).otherwise(F.lit(0.0))

    scored = shifted.withColumn("_val", F.transform(zipped, one))
    return scored.drop("_contrast", *[f"_{c}{d}" for d in (1, 2, 3) for c in ("k", "v")])


def _valence_sums(valences: Column) -> Column:
    """Struct of the sum ``s`` of final valences and their positive, negative and neutral parts."""
    return F.aggregate(
        valences,
        F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("p"), F.lit(0.0).alias("n"),
                 F.lit(0.0).alias("z")),
        lambda a, v: F.struct(
            (a["s"] + v).alias("s"),
            (a["p"] + F.when(v > 0, v + 1).otherwise(0.0)).alias("p"),
            (a["n"] + F.when(v < 0, 1 - v).otherwise(0.0)).alias("n"),
            (a["z"] + F.when(v == 0, 1.0).otherwise(0.0)).alias("z")))


def _sums_of_words(words: list[str], lexicon: dict[str, tuple]) -> tuple[float, ...]:
    """The figures of :func:`_valence_sums` for the words of one text."""
    found = {i: lexicon[word] for i, word in enumerate(words) if word in lexicon}
    contrast = next((i for i, (_, kind) in found.items() if kind == "contrast"), None)
    total, positive, negative, neutral = 0.0, 0.0, 0.0, float(len(words))
    for i, (valence, kind) in found.items():
        if kind != "valence" or not valence:
            continue
        near = [found.get(i - distance, (0.0, None)) for distance in (1, 2, 3)]
        boost = sum((v or 0.0) * decay for (v, k), decay in zip(near, BOOSTER_DECAY) if k == "booster")
        negations = sum(k == "negator" for _, k in near)
        final = (valence + math.copysign(1.0, valence) * boost) * NEGATION_FACTOR ** negations
        if contrast is not None:
            final *= CONTRAST_BEFORE if i < contrast else CONTRAST_AFTER
        total += final
        positive += final + 1 if final > 0 else 0.0
        negative += 1 - final if final < 0 else 0.0
        neutral -= final != 0
    return total, positive, negative, neutral


def _sums_of_text(text: Column, lexicon: dict[str, tuple]) -> Column:
    """The figures of :func:`_valence_sums` for a text."""
    @F.arrow_udf("s double, p double, n double, z double")
    def sums(texts: pa.Array) -> pa.Array:
        rows = [_sums_of_words([w for w in (t or "").split(" ") if w], lexicon)
                for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([row[i] for row in rows], pa.float64()) for i in range(4)], list("spnz"))

    return sums(text)


def _sentiment_scores(sums: Column) -> Column:
    """Struct of neg, neu, pos and compound; all are 0 for a text without words."""
    every = sums["p"] + sums["n"] + sums["z"]
    scores = {"neg": F.bround(sums["n"] / F.nullif(every, F.lit(0.0)), 3),
              "neu": F.bround(sums["z"] / F.nullif(every, F.lit(0.0)), 3),
              "pos": F.bround(sums["p"] / F.nullif(every, F.lit(0.0)), 3),
              "compound": F.bround(sums["s"] / F.sqrt(sums["s"] * sums["s"] + COMPOUND_ALPHA), 4)}
    return F.struct(*[F.coalesce(score, F.lit(0.0)).alias(name) for name, score in scores.items()])


def with_sentiment(df: DataFrame, lexicon: DataFrame, text_col: str = "review_clean",
                   id_col: str = "review_id") -> DataFrame:
    """Add ``neg``, ``neu``, ``pos`` and ``compound`` of ``text_col``; ids must be unique."""
    df = df.where(F.col(id_col).isNotNull())
    if (known := _sent_words(lexicon.select("word", "valence", "kind"))) is not None:
        summed = df.select("*", _sums_of_text(F.col(text_col), known).alias("_sums"))
    else:
        rows = _word_rows(df, split_words(F.col(text_col)), id_col)
        entries = lexicon.groupBy("word").agg(F.first(F.struct("valence", "kind")).alias("e"))
        split = _regrouped(rows.join(entries, "word", "left"), id_col, df.columns,
                           _vals=F.coalesce("e.valence", F.lit(0.0)),
                           _kinds=F.coalesce("e.kind", F.lit("none")))
        summed = _score_tokens(split, "_vals", "_kinds").select(
            *df.columns, _valence_sums(F.col("_val")).alias("_sums"))
    scored = summed.select(*df.columns, _sentiment_scores(F.col("_sums")).alias("_sentiment"))
    return scored.select(
        *df.columns, *[f"_sentiment.{c}" for c in ("neg", "neu", "pos", "compound")])


# --- term statistics ----------------------------------------------------------

def term_frequencies(df: DataFrame, k: int = 200, text_col: str = "review_clean") -> DataFrame:
    """The ``k`` most frequent words of the whole corpus, ranked; ties by token."""
    counts = (df.select(F.explode(split_words(F.col(text_col))).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("count")))
    top = counts.orderBy(F.col("count").desc(), F.col("token").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("token").asc()))
        .alias("rank"), "token", "count")


def extract_terms(text: Column) -> Column:
    """Maximal runs of two or more Unicode letters, digits or underscores."""
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


def term_vocabulary(df: DataFrame, min_df: int = 10, id_col: str = "review_id",
                    text_col: str = "review_clean") -> DataFrame:
    """Terms in at least ``min_df`` reviews with document frequency and smoothed idf.

    ``idf = ln((1 + n) / (1 + df)) + 1`` with ``n`` the number of reviews.
    """
    n = df.select(F.count(F.lit(1))).scalar()
    per_doc = df.select(id_col, F.explode(F.array_distinct(extract_terms(F.col(text_col))))
                        .alias("term"))
    dfreq = per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return (dfreq.where(F.col("df") >= min_df)
            .withColumn("idf", F.log((n + 1) / (F.col("df") + 1)) + 1))


def _weighted_terms(text: Column, idf: dict[str, float]) -> Column:
    """Map of each term of ``idf`` in a text to its weight (see :func:`tfidf_weights`)."""
    @F.arrow_udf("map<string,double>")
    def weigh(texts: pa.Array) -> pa.Array:
        ends, terms, weights = [0], [], []
        for text in texts.to_pylist():
            found = {t: n * idf[t] for t, n in Counter((text or "").split(" ")).items() if t in idf}
            norm = math.sqrt(sum(w * w for w in found.values()))
            terms += found
            weights += [w / norm for w in found.values()]
            ends.append(len(terms))
        return pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(terms, pa.string()),
                                       pa.array(weights, pa.float64()))

    return weigh(F.array_join(extract_terms(text), " "))


def tfidf_weights(df: DataFrame, vocabulary: DataFrame, id_col: str = "review_id",
                  text_col: str = "review_clean") -> DataFrame:
    """(review, term, weight): count × idf, L2-normalised over each review's kept terms."""
    if (idf := _sent_words(vocabulary.select("term", "idf"))) is not None:
        return df.select(id_col, F.explode(_weighted_terms(F.col(text_col), idf)).alias("term", "tfidf"))
    # The texts are shuffled once by review, so that their terms need not be.
    tf = (df.select(id_col, text_col).repartition(id_col)
          .select(id_col, F.explode(extract_terms(F.col(text_col))).alias("term"))
          .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))
    w = tf.join(vocabulary.select("term", "idf"), "term").withColumn(
        "w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(id_col)))
    return w.select(id_col, "term", (F.col("w") / norm).alias("tfidf"))


def with_terms(df: DataFrame, vocabulary: DataFrame, id_col: str = "review_id",
               text_col: str = "review_clean") -> DataFrame:
    """Add ``terms``, a map of each review's terms to their weights (empty if it has none)."""
    if (idf := _sent_words(vocabulary.select("term", "idf"))) is not None:
        return df.withColumn("terms", _weighted_terms(F.col(text_col), idf))
    terms = tfidf_weights(df, vocabulary, id_col, text_col).groupBy(id_col).agg(
        F.map_from_entries(F.collect_list(F.struct("term", "tfidf"))).alias("terms"))
    return df.join(terms, id_col, "left").withColumn("terms", F.coalesce(
        "terms", F.create_map().cast("map<string,double>")))
