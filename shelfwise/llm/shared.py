"""Small helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import run_folder

# Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


# Writers hold one row group of every open file in memory; texts make them large.
ROW_GROUP_BYTES = 8 << 20
# Rows read or handed to a Python worker at once; five hundred whole texts are a megabyte or two.
ROWS_PER_BATCH = 500


def small_batches(spark: SparkSession) -> None:
    """Read whole texts, and hand them to Python workers, in small batches from now on."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", ROWS_PER_BATCH)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: later steps start from files that every executor sees,
    so a lost executor costs only its own tasks.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_space(text: Column) -> Column:
    """The text with every run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word, white space as it was."""
    words = F.regexp_extract_all(text, F.lit(f"(?:{SPACES})?{WORD}"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), n.cast("int")), "")
