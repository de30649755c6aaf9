"""Document quality from hashed word n-grams: logistic regression trained by FTRL-proximal."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources.tables import read_table

#: Runs of letters and digits, and runs of other signs, are words.
WORDS = re.compile(r"\w+|[^\w\s]+")
#: Weights of the model; the last one is the bias.
BUCKETS = 1 << 18
#: Labelled documents that training reads at most, on average.
TRAINING_ROWS = 20_000
#: Models trained side by side and then averaged.
SHARDS = 4
#: The share of a feature among a document's n-grams is multiplied by this.
SCALE = 16.0
SAME_WORD = 1
#: Steps in which the sampled share of the labels is set; fine enough for any number of labels.
SHARE_STEPS = 1 << 48
KNOWN_WORDS = 1 << 17


class _WordHashes(dict):
    """Hash of each word, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh32_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


_hashes = _WordHashes()


def ngram_buckets(text: str | None) -> np.ndarray:
    """Bucket of every word and every pair of neighbouring words; empty without words.

    A word followed by itself is one and the same pair whatever the word, so
    that stuttering texts are known by it.
    """
    words = WORDS.findall(text or "")
    ids = np.fromiter(map(_hashes.__getitem__, words), np.uint32, len(words))
    pairs = ids[:-1] * np.uint32(2654435761) ^ ids[1:] * np.uint32(40503)
    pairs[ids[:-1] == ids[1:]] = SAME_WORD
    mixed = np.concatenate([ids, pairs])
    return (mixed ^ mixed >> np.uint32(15)) % np.uint32(BUCKETS - 1)


#: Stands for no bucket: its weight counts the groups that had rows to learn from.
TRAINED = -1


def train_ftrl(texts, labels, epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
    """Weights after follow-the-regularised-leader updates, one document at a time."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(i):
        shrunk = np.sign(z[i]) * l1 - z[i]
        return np.where(np.abs(z[i]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[i])) / alpha + l2))

    rows = []
    for text, label in zip(texts, labels):
        found, times = np.unique(ngram_buckets(text), return_counts=True)
        rows.append((np.append(found.astype(np.int32), BUCKETS - 1), np.append(SCALE * times / max(1, times.sum()), 1.0), label))
    for _ in range(epochs):
        for i, x, label in rows:
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label
            g = error * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights(np.arange(BUCKETS))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label", key_col: str = "doc_id") -> np.ndarray:
    """Model weights learnt from 0/1 labels.

    The rows are dealt to ``SHARDS`` groups by a hash of the key, each group
    is trained on its own, and the weights are averaged. ``labelled`` must be
    bounded (see :func:`training_sample`). Without any row all weights are 0,
    which scores every text 0.5.
    """

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order")
        w = train_ftrl(rows["text"], rows["label"])
        used = np.flatnonzero(w)
        return pd.DataFrame({"bucket": np.append(used, TRAINED), "weight": np.append(w[used], 1.0)})

    order = F.xxhash64(F.col(key_col).cast("string"))
    rows = labelled.select(
        F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"), order.alias("order")
    ).where("label IS NOT NULL")
    trained = rows.groupBy(F.pmod("order", F.lit(SHARDS)).alias("shard")).applyInPandas(train, "bucket int, weight double")
    found = trained.groupBy("bucket").agg(F.sum("weight").alias("weight")).toPandas().set_index("bucket")["weight"]
    model = np.zeros(BUCKETS, np.float32)
    if len(found):
        groups = found.pop(TRAINED)
        model[found.index.to_numpy(np.int64)] = found / groups
    return model


def score_column(text: Column, model: np.ndarray) -> Column:
    """Probability (0 to 1) that a text is good; an empty or NULL text gets the bias alone."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def score(value: str | None) -> float:
        w = shared.value
        buckets = ngram_buckets(value)
        logit = w[-1] + SCALE * w[buckets].mean(dtype=np.float64) if len(buckets) else w[-1]
        return float(1 / (1 + np.exp(-np.clip(logit, -35, 35))))

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([score(t) for t in texts], dtype="float64")

    return scores(text)


def held_out(key: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all, chosen by its id."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 5 == 0


def training_sample(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Texts with their quality label, for at most about ``max_rows`` documents that are not held out.

    Every labelled document has the same chance, decided by a hash of its id.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()).select(
        "doc_id", F.col("quality").alias("label")
    )
    share = min(1.0, max_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(SHARE_STEPS)) < int(share * SHARE_STEPS))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``documents`` with ``score`` and ``predicted`` (1 from ``threshold`` on); columns of these names are replaced."""
    model = fit(training_sample(documents, labels))
    scored = documents.withColumn("score", score_column(F.col("text"), model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that the classifier accepts, with their columns unchanged."""
    model = fit(training_sample(documents, labels))
    return documents.where(score_column(F.col("text"), model) >= threshold)


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether training could not see it."""
    scored = score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
