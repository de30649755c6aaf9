"""Token totals per source, language and tokenizer, kept up to date by signed changes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.tokens import ID_BYTES, read_definition, word_tokens
from meterlake.sources import lake

GROUPS = ["source", "lang", "tokenizer"]
STORED = "source string, lang string, tokenizer string, documents long, tokens long, batch_id string"


def token_count(text: Column, tokenizer_path: str | None = None) -> Column:
    """Number of tokens of a whole text, without special tokens; 0 for an empty or NULL text."""
    definition = SparkSession.active().sparkContext.broadcast(read_definition(tokenizer_path))

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        encode = word_tokens(definition.value).ids
        return pd.Series([len(encode(t)) // ID_BYTES for t in texts], dtype="int64")

    return counts(text)


def deltas(changes: DataFrame) -> DataFrame:
    """What a batch of changes adds to each group's ``documents`` and ``tokens``.

    A change has the group columns, ``tokens_before`` and ``tokens_after``: an
    insert has no count before, a delete none after, a revision has both, and
    a document that moves to another group is a delete and an insert. A row
    with neither changes nothing. NULL groups are groups of their own.
    """
    known = lambda c: F.col(c).isNotNull().cast("long")
    return changes.groupBy(GROUPS).agg(
        F.sum(known("tokens_after") - known("tokens_before")).alias("documents"),
        F.sum(F.coalesce("tokens_after", F.lit(0)) - F.coalesce("tokens_before", F.lit(0))).alias("tokens"),
    )


def _stored(spark: SparkSession, table: str) -> DataFrame:
    if lake.current_version(spark, table) is None:
        return spark.createDataFrame([], STORED)
    return lake.read_current(spark, table)


def totals(spark: SparkSession, table: str) -> DataFrame:
    """Current totals of all groups that have documents or tokens."""
    return _stored(spark, table).where("batch_id IS NULL AND (documents != 0 OR tokens != 0)").drop("batch_id")


def commit_batch(spark: SparkSession, table: str, batch_id: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the totals once; False if ``batch_id`` was added before.

    Totals and the names of all committed batches are written together as one
    new version of ``table``. It becomes visible when complete, so a batch
    that fails or is sent again is never counted in part or twice. One writer
    at a time may commit.
    """
    stored = _stored(spark, table)
    if not stored.where(F.col("batch_id") == batch_id).isEmpty():
        return False
    before = stored.where("batch_id IS NULL").drop("batch_id")
    summed = before.unionByName(deltas(changes)).groupBy(GROUPS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")
    )
    batches = stored.where("batch_id IS NOT NULL").unionByName(
        spark.createDataFrame([(None, None, None, None, None, batch_id)], STORED)
    )
    lake.write_version(summed.withColumn("batch_id", F.lit(None).cast("string")).unionByName(batches), table)
    return True
