"""A spam classifier learned from the message reports.

Labels: a reported message's majority verdict (``spam`` = 1); ties and
unreported messages are unlabeled. Features come from the message alone --
its body's words and character n-grams, its sender and its shape -- never
from the reports, so every message can be scored. The model is Spark ML's
logistic regression over hashed features: training is distributed, and
scoring is a map over the messages.
"""

from __future__ import annotations

import string

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_FEATURES = 1 << 16


def majority_labels(reports: DataFrame) -> DataFrame:
    """``(log_partition, log_offset, label)`` for reports with a majority."""
    votes = reports.groupBy("log_partition", "log_offset").agg(
        F.count(F.when(F.col("verdict") == "spam", True)).alias("_spam"),
        F.count(F.when(F.col("verdict") == "not_spam", True)).alias("_ham"),
    )
    return votes.where(F.col("_spam") != F.col("_ham")).select(
        "log_partition", "log_offset", (F.col("_spam") > F.col("_ham")).cast("double").alias("label")
    )


def message_features(messages: DataFrame) -> DataFrame:
    """Adds ``tokens`` (lower-cased words, ``sender=`` and ``receiver=``
    tokens) and ``shape`` numbers (length, digits, upper case, links)."""
    words = F.split(F.lower(F.col("body")), r"[^\p{L}\p{N}$%<>]+")
    tokens = F.array_union(
        F.filter(words, lambda w: w != ""),
        F.array(
            F.concat(F.lit("sender="), F.col("sender")),
            F.concat(F.lit("receiver="), F.col("receiver")),
        ),
    )
    body = F.col("body")
    length = F.char_length(body).cast("double")
    return messages.withColumns(
        {
            "tokens": tokens,
            "f_len": F.log1p(length),
            "f_digits": (length - F.char_length(F.translate(body, string.digits, ""))) / (length + 1),
            "f_upper": (length - F.char_length(F.translate(body, string.ascii_uppercase, ""))) / (length + 1),
            "f_money": body.rlike(r"[$€£]|(?i)free|win|offer|prize|click").cast("double"),
            "f_link": body.rlike(r"(?i)https?://|www\.").cast("double"),
        }
    )


def spam_pipeline() -> Pipeline:
    hashed = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASH_FEATURES)
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=1)
    assemble = VectorAssembler(
        inputCols=["tfidf", "f_len", "f_digits", "f_upper", "f_money", "f_link"],
        outputCol="features",
    )
    model = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=30, regParam=0.01, elasticNetParam=0.0
    )
    return Pipeline(stages=[hashed, idf, assemble, model])


def train_spam_model(messages: DataFrame, reports: DataFrame) -> PipelineModel:
    """Fits the pipeline on the labeled messages. The training set is the
    reported messages only, and every optimiser pass reads it, so it is
    checkpointed once instead of being rebuilt from the logs per pass. Features are
    computed for those messages alone."""
    labeled = messages.join(majority_labels(reports), ["log_partition", "log_offset"]).checkpoint(eager=True)
    return spam_pipeline().fit(message_features(labeled).checkpoint(eager=True))


def score_messages(model: PipelineModel, messages: DataFrame) -> DataFrame:
    scored = model.transform(message_features(messages))
    return scored.select(
        "log_partition",
        "log_offset",
        vector_to_array("probability")[1].alias("spam_score"),
    )
