"""Text-stage jobs: tokens, cleaned text, lengths, sentiment, TF-IDF, embeddings."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import embed, profile, text
from ..session import new_output_path
from ..sources.tables import read_table, stage, write_parquet
from .reviews import review_table, review_texts

MIN_DF = 10


def word_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name)
            for name in ("stop_words", "word_tags", "lemmas", "sentiment_lexicon",
                         "lexicon_overrides")}


def clean_reviews(reviews: DataFrame, words: dict[str, DataFrame],
                  spread: bool = True) -> DataFrame:
    """Any review table with ``review``, ``tokens`` and ``review_clean`` added (lazy)."""
    return text.with_clean_text(reviews, words["stop_words"], words["word_tags"],
                                words["lemmas"], spread=spread)


def cleaned_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """The texts of the review table with ``review``, ``tokens`` and ``review_clean`` (lazy)."""
    texts = review_texts(spark, base_dir).drop("review_rating")
    return clean_reviews(texts, word_tables(spark, base_dir))


def review_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each review composed from title and text, and its lower-case tokens."""
    return text.with_tokens(review_table(spark, base_dir)).select("review_id", "review",
                                                                  "tokens")


def clean_review_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop words removed, tokens lemmatised by word class, one-letter tokens dropped."""
    return cleaned_reviews(spark, base_dir).select("review_id", "review_clean")


def review_length_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.length_features(cleaned_reviews(spark, base_dir)).select(
        "review_id", "nb_chars", "nb_words", "word_count")


def score_reviews(reviews: DataFrame, words: dict[str, DataFrame],
                  spread: bool = True) -> DataFrame:
    """Any review table, cleaned, with lengths and lexicon sentiment (lazy)."""
    cleaned = text.length_features(clean_reviews(reviews, words, spread))
    return text.with_sentiment(cleaned, words["sentiment_lexicon"])


def sentiment_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned reviews with lengths and lexicon sentiment (lazy)."""
    # Deduplication has just dealt the texts to all tasks, so they are scored there.
    return score_reviews(review_texts(spark, base_dir), word_tables(spark, base_dir), spread=False)


def review_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return sentiment_frame(spark, base_dir).select("review_id", "neg", "neu", "pos", "compound")


def lexicon_override_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    w = word_tables(spark, base_dir)
    return text.merge_lexicon(w["sentiment_lexicon"], w["lexicon_overrides"])


def review_sentiment_with_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment of each cleaned review under the override-merged lexicon, with the
    plain lexicon's compound score beside it.

    Overrides re-weight domain words (for example "small" or "overprice"); comparing
    both compounds shows which reviews the overrides move. An override of several
    words can never match, because the text is scored token by token.
    """
    words = word_tables(spark, base_dir)
    cleaned = cleaned_reviews(spark, base_dir)
    merged = text.merge_lexicon(words["sentiment_lexicon"], words["lexicon_overrides"])
    plain = text.with_sentiment(cleaned.select("review_id", "review_clean"),
                                words["sentiment_lexicon"])
    return (text.with_sentiment(plain.select("review_id", "review_clean",
                                             F.col("compound").alias("compound_plain")),
                                merged.select("word", "valence", "kind"))
            .select("review_id", "neg", "neu", "pos", "compound", "compound_plain"))


def term_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 200 most frequent cleaned words of the whole corpus."""
    return text.term_frequencies(cleaned_reviews(spark, base_dir), k=200)


def tfidf_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """(review, term, weight) for terms found in at least ten reviews."""
    cleaned = stage(clean_review_text(spark, base_dir), "clean_text")
    vocab = stage(text.term_vocabulary(cleaned, MIN_DF), "vocabulary")
    return text.tfidf_weights(cleaned, vocab)


def doc_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """A five-dimensional vector per review from word vectors trained on all reviews."""
    cleaned = stage(clean_review_text(spark, base_dir), "clean_text")
    model = embed.fit_embedding(cleaned)
    return embed.embed(cleaned, model).select("review_id", "embedding")


def extreme_sentiment_reviews(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most positive and k most negative reviews of at least five cleaned words."""
    scored = sentiment_frame(spark, base_dir).where(F.col("nb_words") >= 5)
    sides = []
    for side in ("pos", "neg"):
        top = scored.orderBy(F.col(side).desc(), F.col("review_id").asc()).limit(k)
        sides.append(top.select(F.lit(side).alias("side"), "review_id",
                                F.col(side).alias("score")))
    both = sides[0].unionByName(sides[1])
    order = Window.partitionBy("side").orderBy(F.col("score").desc(), F.col("review_id").asc())
    return both.select("side", F.row_number().over(order).alias("rank"), "review_id", "score")


def sentiment_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of compound sentiment for bad and good reviews."""
    scored = sentiment_frame(spark, base_dir).withColumn(
        "bad", F.when(F.col("review_rating") < 3.1, 1).otherwise(0))
    return profile.kde(scored, "compound", "bad", points=200)


def featurize(spark: SparkSession, base_dir: str, min_df: int = MIN_DF):
    """The whole text stage, lazily: (features table, vocabulary, embedding model)."""
    return featurize_reviews(review_texts(spark, base_dir), word_tables(spark, base_dir),
                             min_df)


def featurize_reviews(reviews: DataFrame, words: dict[str, DataFrame], min_df: int = MIN_DF):
    """Text stage of any review table: (features table, vocabulary, embedding model).

    The cleaned and scored text is stored once: the vocabulary, the TF-IDF weights,
    the embedding passes and the features table all read it.
    """
    texts = reviews.select("review_id", "review_title", "review_text")
    frame = stage(score_reviews(texts, words).select(*FEATURE_COLUMNS[:-2]), "text_frame")
    cleaned = frame.select("review_id", "review_clean")
    vocab = stage(text.term_vocabulary(cleaned, min_df), "vocabulary")
    model = embed.fit_embedding(cleaned)
    return text.with_terms(embed.embed(frame, model), vocab), vocab, model


FEATURE_COLUMNS = ["review_id", "review", "review_clean", "nb_chars", "nb_words", "neg",
                   "neu", "pos", "compound", "embedding", "terms"]


def save_features(spark: SparkSession, reviews: DataFrame,
                  words: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame, str]:
    """Featurize, save features, vocabulary and text model; return the stored tables and their
    folder."""
    features, vocab, model = featurize_reviews(reviews, words)
    out = new_output_path(spark, "features")
    write_parquet(features.select(*FEATURE_COLUMNS), out + "/features")
    write_parquet(vocab.select("term", "df", "idf"), out + "/vocabulary")
    model.save(out + "/embedding_model")
    spark.createDataFrame([(json.dumps({"min_df": MIN_DF}),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(out + "/params")
    return spark.read.parquet(out + "/features"), spark.read.parquet(out + "/vocabulary"), out


def review_featurize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and save the features table, its vocabulary and the fitted text model."""
    features, _, _ = save_features(spark, review_texts(spark, base_dir),
                                word_tables(spark, base_dir))
    return features


# Reference SQL (DuckDB dialect) for the tests.

LEXICON_OVERRIDE_MERGE_SQL = """
SELECT coalesce(l.word, o.entry) AS word, coalesce(o.valence, l.valence) AS valence,
       coalesce(l.kind, 'valence') AS kind, o.entry IS NOT NULL AS overridden
FROM sentiment_lexicon l FULL OUTER JOIN lexicon_overrides o ON l.word = o.entry"""
