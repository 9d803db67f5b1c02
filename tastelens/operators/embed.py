"""Dense review embeddings from word vectors.

MLlib has no paragraph-vector trainer, so each review is embedded as the mean of
Word2Vec vectors of its cleaned words, which fills the same role: a small dense
vector trained on the whole corpus, equal for equal texts. Training runs on the
cluster (``numPartitions`` workers); only the vocabulary and its vectors, which
are model-sized, live in the model.
"""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import split_words

EMBED_SIZE = 5
EMBED_WINDOW = 2
EMBED_MIN_COUNT = 1
EMBED_SEED = 77


def fit_embedding(df: DataFrame, text_col: str = "review_clean", size: int = EMBED_SIZE,
                  window: int = EMBED_WINDOW, min_count: int = EMBED_MIN_COUNT,
                  seed: int = EMBED_SEED, partitions: int | None = None) -> Word2VecModel:
    """Train word vectors on the split cleaned text of every row."""
    words = df.select(split_words(F.col(text_col)).alias("_words"))
    parts = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    w2v = Word2Vec(vectorSize=size, windowSize=window, minCount=min_count, seed=seed,
                   inputCol="_words", outputCol="_vec", numPartitions=parts,
                   maxSentenceLength=1000)
    return w2v.fit(words)


def embed(df: DataFrame, model: Word2VecModel, text_col: str = "review_clean",
          out_col: str = "embedding") -> DataFrame:
    """Add ``out_col``: the mean word vector of each row's cleaned text (zeros if empty)."""
    with_words = df.withColumn("_words", split_words(F.col(text_col)))
    out = model.setInputCol("_words").setOutputCol("_vec").transform(with_words)
    return out.withColumn(out_col, vector_to_array("_vec")).drop("_words", "_vec")
