"""Corpus-wide word counts and size-limited selection of the most frequent words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.batches import Batches, iter_text_chunks
from tallyward.runtime import releasing_shuffles
from tallyward.session import new_work_folder

MAX_FREQUENT_WORD_BYTES = 64
WORD_CHUNK_BYTES = 4 << 20

WordCounter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def count_words(
    texts: DataFrame, count_fn: WordCounter, word_type: str = "string"
) -> DataFrame:
    """Apply ``count_fn`` to each chunk of the ``text`` column and sum ``times`` per ``word``."""

    def count_chunks(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, WORD_CHUNK_BYTES):
            yield pa.record_batch(
                list(count_fn(chunk["text"])), names=["word", "times"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_chunks, f"word {word_type}, times long"
    )
    return partial_counts.groupBy("word").agg(F.sum("times").alias("times"))


def to_word_key(word_col: str) -> Column:
    """Return the word, or its SHA-256 digest if it is long.

    This makes words of any length eligible for :func:`select_frequent_words`. A digest is longer
    than any unhashed word, so the two cannot collide.
    """
    is_short = F.octet_length(word_col) < MAX_FREQUENT_WORD_BYTES
    return F.when(is_short, F.col(word_col)).otherwise(F.sha2(word_col, 256))


def write_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Materialise a vocabulary as Parquet in the shared folder, at a fifth of a checkpoint's size."""
    spark = vocabulary.sparkSession
    path = f"{new_work_folder(spark)}/vocabulary"
    with releasing_shuffles(spark):
        vocabulary.write.parquet(path, compression="zstd")
    return spark.read.schema(vocabulary.schema).parquet(path)


def select_frequent_words(
    counts: DataFrame, limit: int, min_count: int = 2
) -> DataFrame:
    """Filter a stored vocabulary to at most ``limit`` of its most frequent short words.

    Tied words that would exceed the limit are all excluded. The threshold comes from a histogram of
    the counts, which avoids sorting or collecting the words themselves.
    """
    is_short = F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES
    eligible = counts.filter(is_short & (F.col("times") >= min_count))
    histogram = (
        eligible.groupBy("times")
        .count()
        .orderBy(F.desc("times"))
        .limit(limit)
        .toArrow()
    )
    cutoffs = histogram["times"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    return eligible.filter(
        F.col("times") >= int(cutoffs[-1]) if len(cutoffs) else F.lit(False)
    )
