"""Helpers to read, key, deduplicate and tokenize documents using built-in functions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    sqrt,
    struct,
    translate,
    when,
    xxhash64,
)

from loadcube.operators.frames import repeated, repartition_for_explode
from loadcube.operators.joins import join_salted
from loadcube.workspace import stage

# Java regexes use a lookup table for listed characters, which is three times as fast as ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# Runs of ASCII alphanumerics and non-ASCII characters.
PLAIN_WORD = f"[^{_SEPARATORS}]+"
# Runs of non-whitespace characters. Java regexes only recognize ASCII whitespace.
SPACED_WORD = r"\S+"

# Intermediate tables key documents by id and text hash, so texts that share an id stay distinct.
KEY = ["id", "text_hash"]
NULL_ID = 2**63 - 1

MAX_BROADCAST_ROWS = 500_000
COPIES_PER_SPLIT = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus's Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def key_columns() -> list[Column]:
    """Return a document's `KEY` columns, which are never null."""
    non_null_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID))
    return [non_null_id.alias("id"), xxhash64("text").alias("text_hash")]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `KEY`, `doc_id` and `text` of each document."""
    return docs.select(*key_columns(), "doc_id", text_or_empty().alias("text"))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate the rows of `keyed_texts`, recording each row's count in `copies`.

    Duplicates are detected by key, so only their texts are shuffled, and only once per task.
    """
    texts = keyed_texts(docs)
    with_copies = texts.withColumn("copies", lit(1).cast("long"))
    duplicate_keys = stage(repeated(texts, KEY))
    if duplicate_keys.isEmpty():
        return with_copies
    duplicate_groups = join_narrow(texts, duplicate_keys, KEY, "semi").groupBy(
        texts.columns
    )
    deduped = stage(duplicate_groups.agg(count("*").alias("copies")))
    return join_narrow(with_copies, duplicate_keys, KEY, "anti").unionByName(deduped)


def explode_copies(rows: DataFrame) -> DataFrame:
    """Explode each `KEY` to `copies` rows numbered by `copy`, spreading large counts over tasks."""
    starts = sequence(lit(0), col("copies") - 1, col("piece"))
    split_size = greatest(ceil(sqrt("copies")), lit(COPIES_PER_SPLIT))
    splits = rows.withColumn("piece", split_size).withColumn("copy", explode(starts))
    copy_ids = sequence("copy", least(col("copy") + col("piece"), "copies") - 1)
    return (
        repartition_for_explode(splits, [*KEY, "copy"])
        .withColumn("copy", explode(copy_ids))
        .drop("piece")
    )


def join_narrow(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a staged lookup table that has only a few numeric columns.

    A small table is broadcast to avoid shuffling text. Otherwise, hot keys are salted.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), list(keys), how)
    return join_salted(rows, lookup_df, keys, how)


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop the documents whose `KEY` appears in the staged table `excluded_keys`."""
    keyed_docs = docs.select(*key_columns(), struct("*").alias("row"))
    return join_narrow(keyed_docs, excluded_keys.select(*KEY), KEY, "anti").select(
        "row.*"
    )


def spaced_words(text: Column) -> Column:
    """Split text on whitespace without normalizing the words."""
    return regexp_extract_all(text, lit(SPACED_WORD), 0)


def plain_words(text: Column) -> Column:
    """Split text on non-alphanumeric ASCII characters, lowercasing only A to Z."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    lowercased = when(is_ascii, lower(text)).otherwise(translated)
    return regexp_extract_all(lowercased, lit(PLAIN_WORD), 0)


def count_plain_words(text: Column) -> Column:
    """Count the `plain_words` in a text without the cost of lowercasing them."""
    return regexp_count(text, lit(PLAIN_WORD)).cast("long")


def explode_ngrams(df: DataFrame, sizes: Iterable[int]) -> DataFrame:
    """Explode `words` into n-grams of each size, adding `position`, `gram_size` and hash `gram`."""
    # A non-outer explode would make Spark infer a filter that tokenizes the text a second time.
    exploded = df.select("*", posexplode_outer("words").alias("position", "word"))

    def hash_ngram(size: int) -> Column:
        next_words = [
            get("words", col("position") + offset) for offset in range(1, size)
        ]
        return when(col("gram_size") == size, xxhash64("word", *next_words))

    sizes = sorted(set(sizes)) or [1]
    with_sizes = exploded.withColumn("gram_size", explode(lit(sizes)))
    in_bounds = with_sizes.filter(col("position") + col("gram_size") <= F.size("words"))
    return in_bounds.withColumn("gram", coalesce(*map(hash_ngram, sizes), lit(0))).drop(
        "word"
    )
