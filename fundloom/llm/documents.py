"""Shared DataFrame helpers for the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.session import get_shuffle_partitions

# Composite key that identifies a row even when doc_id is null or duplicated.
ROW_KEY = ["id", "tag"]
_NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sanitise_text(column: str | Column = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns, which sort by doc_id with nulls last."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64("text", F.isnull("doc_id")).alias("tag"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the row key and nest all input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def beside_texts(per_document: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow per-document table that is joined to the texts.

    The table grows with the corpus. The hint avoids both broadcasting it and sorting the texts.
    """
    return per_document.hint("shuffle_hash")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of ``struct`` as columns, replacing any columns with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    with_struct = df.select("*", struct.alias(temp_col))
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join ``lookup``, which must be unique on ``key``, with salting to handle key skew.

    Rows are salted by a hash of ``salt_by``. Each lookup row is replicated only for the salt
    values that occur with its key.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("_salt", salt)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def sample_rated_documents(
    docs: DataFrame, ratings: DataFrame, max_examples: int
) -> DataFrame:
    """Return doc_id, text and grade for up to ``max_examples`` rated documents, sampled by id hash.

    ``ratings`` has doc_id and grade; rows with a null in either are dropped. Duplicate ids resolve
    to the minimum grade and the lexicographically greatest text.
    """
    sampled_ratings = (
        ratings.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    rated_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ratings), "doc_id"
    )
    return rated_docs.groupBy("doc_id", "grade").agg(
        F.max(sanitise_text()).alias("text")
    )
