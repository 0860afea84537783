"""Word vectors: daily skip-gram training, subword vectors, trained scoring.

The daily scoring job trains 100-dimension skip-gram vectors on the data
day's body tokens (context window 4, minimum count 5, 50 epochs), keeps them
per day, and scores the day's articles against the seed lexicon with them.
Training is Spark ML's ``Word2Vec``: the vocabulary is counted by a
distributed aggregate, the model (one vector per vocabulary word of one day)
is small, and training runs over ``num_partitions`` partitions of the day's
documents, more of them on larger days.  Training is not repeatable across runs, so its output is judged
by its vocabulary and by vector quality, not by value.

Words below the minimum count (and unseen words) can be given a vector from
their character n-grams (3 to 6 characters of the word wrapped in ``<`` and
``>``): each n-gram's vector is the mean of the known words containing it,
and a word's vector is the mean over its known n-grams.  Both means are
grouped aggregates (``Summarizer.mean``), so no vocabulary goes through the
driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.text import split_words
from newsloom.operators import sentiment as S
from newsloom.plans import scoring
from newsloom.session import scratch_path
from newsloom.sources.tables import ARTICLES, SEED_LEXICON, WORD_VECTORS, as_date, read_table

DEFAULT_RUN_DATE = "2024-03-15"
KEY = ["section", "article_id"]

# Training settings of the daily job.
DIMENSIONS = 100
WINDOW = 4
MIN_COUNT = 5
EPOCHS = 50

# Each part of a day learns by itself for an epoch, so parts must not be small.
# Vectors of 210,000 tokens were as good from 12 parts as from 4.
PARTITIONS = 4
PARTITION_TOKENS = 50_000

# Character n-gram lengths for subword vectors.
MIN_NGRAM, MAX_NGRAM = 3, 6


def data_day(run_date) -> dt.date:
    return as_date(run_date) - dt.timedelta(days=1)


def training_documents(articles: DataFrame, day) -> DataFrame:
    """Token lists of the day's non-blank articles (every stored row)."""
    return (articles.filter((F.col("news_day") == F.lit(as_date(day)))
                            & (F.col("body") != "blank"))
            .select(split_words("body_terms").alias("tokens")))


def training_partitions(docs: DataFrame) -> int:
    """In how many parts to train: :data:`PARTITIONS`, or more of at least
    :data:`PARTITION_TOKENS` tokens each, up to one per core."""
    tokens = docs.agg(F.sum(F.size("tokens"))).first()[0] or 0
    return max(PARTITIONS, min(tokens // PARTITION_TOKENS, docs.sparkSession.sparkContext.defaultParallelism))


def train_vectors(docs: DataFrame, dim: int = DIMENSIONS, window: int = WINDOW,
                  min_count: int = MIN_COUNT, epochs: int = EPOCHS, num_partitions: int | None = None,
                  seed: int | None = None) -> DataFrame:
    """(word, vector array<double>) for every word seen at least ``min_count`` times.

    A day where no word reaches ``min_count`` has an empty vocabulary and
    gives no rows (Word2Vec itself refuses to fit on it).  Without ``num_partitions``
    a large day is trained on all cores, see :func:`training_partitions`.
    """
    frequent = (docs.select(F.explode("tokens").alias("_w")).groupBy("_w").count()
                .filter(F.col("count") >= min_count).limit(1).count())
    if frequent == 0:
        return docs.sparkSession.createDataFrame([], "word string, vector array<double>")
    w2v = Word2Vec(vectorSize=dim, windowSize=window, minCount=min_count, maxIter=epochs,
                   numPartitions=num_partitions or training_partitions(docs), inputCol="tokens", outputCol="_v")
    if seed is not None:
        w2v = w2v.setSeed(seed)
    model = w2v.fit(docs)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def save_vectors(vectors: DataFrame, base: str, day) -> None:
    """Store one day's vectors under ``day=...``, replacing an earlier run of that day."""
    (vectors.withColumn("day", F.lit(as_date(day)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(base))


def train_day(spark: SparkSession, articles: DataFrame, run_date=DEFAULT_RUN_DATE,
              base: str | None = None, **settings) -> DataFrame:
    """Train on the data day (run_date - 1), save under that day, and return
    the saved (day, word, vector) rows."""
    day = data_day(run_date)
    base = base or scratch_path(spark, "vectors")
    save_vectors(train_vectors(training_documents(articles, day), **settings), base, day)
    saved = spark.read.schema("word string, vector array<double>, day date").parquet(base)
    return saved.filter(F.col("day") == F.lit(day)).select("day", "word", "vector")


def train_word_vectors(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The data day's skip-gram vectors, kept under that day."""
    return train_day(spark, read_table(spark, root, ARTICLES), run_date)


# --------------------------------------------------------------------------
# Subword vectors
# --------------------------------------------------------------------------

def char_ngrams(word, low: int = MIN_NGRAM, high: int = MAX_NGRAM):
    """Distinct character n-grams of '<word>' with ``low`` <= n <= ``high``."""
    wrapped = F.concat(F.lit("<"), word, F.lit(">"))
    size = F.length(wrapped)

    def of_length(n: int):
        starts = F.sequence(F.lit(1), F.greatest(size - F.lit(n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.substring(wrapped, i, n))

    grams = [of_length(n) for n in range(low, high + 1)]
    return F.filter(F.array_distinct(F.flatten(F.array(*grams))),
                    lambda g: F.length(g) >= F.lit(low))


def ngram_vectors(known: DataFrame) -> DataFrame:
    """(ngram, vector): the mean vector of the known words containing each n-gram."""
    grams = known.select(F.explode(char_ngrams(F.col("word"))).alias("ngram"),
                         array_to_vector("vector").alias("v"))
    return grams.groupBy("ngram").agg(Summarizer.mean(F.col("v")).alias("v"))


def subword_vectors_for(words: DataFrame, known: DataFrame) -> DataFrame:
    """(word, vector, n_ngrams) for each of ``words`` having a known n-gram."""
    grams = words.select("word", F.explode(char_ngrams(F.col("word"))).alias("ngram"))
    hit = grams.join(ngram_vectors(known), "ngram")
    return (hit.groupBy("word").agg(Summarizer.mean(F.col("v")).alias("v"),
                                    F.count(F.lit(1)).alias("n_ngrams"))
            .select("word", vector_to_array("v").alias("vector"), "n_ngrams"))


def subword_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors from character n-grams for every title or body word without a vector."""
    known = read_table(spark, root, WORD_VECTORS).select("word", "vector")
    text = F.concat_ws(" ", F.col("title_terms"), F.col("body_terms"))
    words = read_table(spark, root, ARTICLES).select(
        F.explode(split_words(text)).alias("word")).distinct()
    missing = words.join(known.select("word"), "word", "left_anti")
    return subword_vectors_for(missing, known)


# --------------------------------------------------------------------------
# Trained scoring
# --------------------------------------------------------------------------

def day_vectors(trained: DataFrame, articles: DataFrame, day) -> DataFrame:
    """The day's vectors plus subword vectors for its words below the minimum count."""
    known = trained.select("word", "vector")
    words = training_documents(articles, day).select(
        F.explode("tokens").alias("word")).distinct()
    rare = words.join(known.select("word"), "word", "left_anti")
    return known.unionByName(subword_vectors_for(rare, known).select("word", "vector"))


def score_with_training(spark: SparkSession, articles: DataFrame, lexicon: DataFrame,
                        run_date=DEFAULT_RUN_DATE, vectors_base: str | None = None,
                        **settings) -> DataFrame:
    """Train the day's vectors, then score the day's articles with them."""
    day = data_day(run_date)
    trained = train_day(spark, articles, run_date, vectors_base, **settings)
    vectors = day_vectors(trained, articles, day)
    staged = scratch_path(spark, "day-vectors")
    vectors.write.parquet(staged)
    vectors = spark.read.parquet(staged)
    docs = S.day_documents(articles, day, day)
    scored = S.score_documents(docs, S.word_polarity(vectors, lexicon), vectors, KEY)
    return scored.select(*KEY, *S.SCORE_OUTPUT)


def run_trained_scoring(spark: SparkSession, articles_table: str, lexicon: DataFrame,
                        vectors_base: str, snapshots: str, run_date=DEFAULT_RUN_DATE,
                        **settings) -> dict[str, int]:
    """The daily scoring job with its writes: train and keep the day's
    vectors under ``vectors_base``, score the day, write the dated snapshot
    and rewrite the score columns of the article table (by key)."""
    articles = spark.read.parquet(articles_table)
    scores = score_with_training(spark, articles, lexicon, run_date, vectors_base, **settings)
    return scoring.publish_day_scores(spark, scores, data_day(run_date), articles_table,
                                      snapshots)


def score_articles_trained(spark: SparkSession, root: str,
                           run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The full daily scoring job: train the day's vectors, then score with them."""
    return score_with_training(spark, read_table(spark, root, ARTICLES),
                               read_table(spark, root, SEED_LEXICON), run_date)
