"""Telling the language of a post from its text alone.

A naive Bayes model over runs of two to four characters, hashed to a fixed
number of features, so its size depends on the number of languages and not on
the posts it learns from.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.operators.filters import filter_originals

RUN_LENGTHS = (2, 3, 4)
FEATURES = 2**18
SMOOTHING = 0.1
# What says nothing about the language: links, names, tags, digits, marks and spaces.
NAMES_AND_LINKS = r"(https?://|[@#])\S+"
NO_LETTERS = r"[\s\p{N}\p{P}\p{S}]+"
UNDETERMINED = "und"
# One in so many original posts is held out to measure the model.
HELD_OUT = 5


def with_features(posts: DataFrame) -> DataFrame:
    """``posts`` with ``features``, how often each run of characters occurs in ``text``."""
    letters = F.regexp_replace(F.regexp_replace(F.lower("text"), NAMES_AND_LINKS, " "), NO_LETTERS, " ")
    runs = posts.withColumn("_chars", F.split(F.concat(F.lit(" "), letters, F.lit(" ")), ""))
    names = [f"_runs_{n}" for n in RUN_LENGTHS]
    for n, name in zip(RUN_LENGTHS, names, strict=True):
        runs = NGram(n=n, inputCol="_chars", outputCol=name).transform(runs)
    runs = runs.withColumn("_runs", F.concat(*names))
    return HashingTF(numFeatures=FEATURES, inputCol="_runs", outputCol="features").transform(runs).drop("_chars", "_runs", *names)


def train_language_model(labelled: DataFrame) -> PipelineModel:
    """Learn from ``text`` and ``label``; the model adds ``predicted`` to rows with features.

    It sends the driver a fixed number of sums per label.
    """
    indexed = StringIndexer(inputCol="label", outputCol="_label").fit(labelled)
    bayes = NaiveBayes(featuresCol="features", labelCol="_label", predictionCol="_predicted", smoothing=SMOOTHING)
    model = bayes.fit(indexed.transform(with_features(labelled)))
    return PipelineModel([model, IndexToString(inputCol="_predicted", outputCol="predicted", labels=indexed.labels)])


def recover_languages(posts: DataFrame) -> DataFrame:
    """Name the language of undetermined original posts, and of held-out ones to check the names.

    Learns from the other original posts; a post is held out if its id is
    divisible by HELD_OUT.  Returns ``tweet_id``, ``language``, ``held_out``
    and ``predicted``.  ``posts`` is read three times.
    """
    originals = filter_originals(posts).select("tweet_id", "text", "language", F.lower("language").alias("label"))
    undetermined = F.col("label") == UNDETERMINED
    chosen = F.col("tweet_id") % HELD_OUT == 0
    training = originals.where(~undetermined & ~chosen)
    asked = originals.where(undetermined | chosen).withColumn("held_out", ~undetermined)
    if training.isEmpty():
        return asked.select("tweet_id", "language", "held_out", F.col("label").alias("predicted")).limit(0)
    named = train_language_model(training.select("text", "label")).transform(with_features(asked.drop("label")))
    return named.select("tweet_id", "language", "held_out", "predicted")
