"""Read text files of any size as blocks of numbered lines, each with its file's header.

A block is a row with the file's metadata columns and ``first_line``, an array of data ``lines`` and
the number of preceding data lines in ``lines_before``. Empty lines are skipped. Every file has
exactly one block where ``lines_before`` is 0, which is empty if the file has no data lines.

Files are read in *splits* (``_piece``): Spark input splits or download chunks. Only the line count
and first line of each split are aggregated. The resulting offsets and headers are joined back by
split rather than by file, so lines stay in their partitions and no task has to hold a whole file.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.functions.text import decode_text
from tallyward.runtime import (
    broadcast_if_small_in_bytes,
    checkpoint,
    checkpoint_measured,
    evaluate_once,
    create_small_dataframe,
    spread,
)

LINES_PER_BLOCK = 2000

Paths = str | Sequence[str]

_SPLIT_KEY_COLUMNS = ["_file", "_piece"]


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(dict.fromkeys(paths))


def _body_lines_sql(is_file_start: str) -> str:
    """Build SQL to split ``body`` into non-empty lines, stripping the file's byte-order mark."""
    text = (
        rf"IF({is_file_start} AND startswith(body, '\uFEFF'), substring(body, 2), body)"
    )
    return rf"array_remove(split(replace({text}, '\r\n', '\n'), '\n'), '')"


def read_text_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read whole files into a DataFrame of ``file_name``, ``fetched_at`` and ``body``.

    Each file must fit in a single row; use :func:`read_line_blocks` for larger files.
    """
    return spark.read.text(_as_list(paths), wholetext=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_modification_time AS fetched_at",
        "value AS body",
    )


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List each file's ``file_name`` and ``fetched_at``. The timestamp is null for 0-byte files."""
    files_df = spark.read.load(_as_list(paths), "binaryFile")
    non_empty_df = files_df.selectExpr(
        "_metadata.file_path AS file_name", "modificationTime AS fetched_at"
    )
    # Scans skip empty files. inputFiles() includes them, but uses ":///" in URIs without a host.
    listed_paths = [
        (name.replace(":///", ":/", 1),)
        for name in dict.fromkeys(files_df.inputFiles())
    ]
    return non_empty_df.join(
        create_small_dataframe(spark, listed_paths, {"file_name": "string"}),
        "file_name",
        "full",
    )


def read_line_blocks(
    spark: SparkSession,
    paths: Paths,
    lines_per_block: int = LINES_PER_BLOCK,
    files: DataFrame | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Read files into blocks of lines, with Spark reading the input splits in parallel.

    Blocks include the :func:`list_files` columns. Pass an extended listing as ``files`` to add more.
    """
    lines_df = spark.read.text(_as_list(paths), lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS _file",
        "_metadata.file_block_start AS _piece",
        "value",
    )
    # Decode first: in undecoded text, an invalid byte makes ``length`` skip the bytes after it.
    lines_df = (
        lines_df.filter(r"value NOT IN ('', '\r')")
        .withColumn("text", decode_text("value", encoding))
        .selectExpr(
            *_SPLIT_KEY_COLUMNS,
            r"IF(endswith(text, '\r'), left(text, len(text) - 1), text) AS line",
        )
    )
    blocks_df = lines_df.mapInArrow(
        partial(_group_lines_into_blocks, size=lines_per_block),
        "_file long, _piece long, _offset long, lines array<string>",
    )
    return _assign_line_offsets(
        checkpoint(blocks_df), list_files(spark, paths) if files is None else files
    )


def _group_lines_into_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive lines into blocks, each with its line offset within the split."""
    last_split_key, lines_seen = None, 0
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name].to_numpy() for name in _SPLIT_KEY_COLUMNS])
        row_indices = np.arange(len(batch))
        is_split_start = np.append(
            keys[0].tolist() != last_split_key, (keys[1:] != keys[:-1]).any(axis=1)
        )
        offsets = row_indices - np.maximum.accumulate(
            np.where(is_split_start, row_indices, -lines_seen)
        )
        last_split_key = keys[-1].tolist()
        lines_seen = offsets[-1] + 1
        block_starts = np.flatnonzero((offsets % size == 0) | (row_indices == 0))
        lines = pa.ListArray.from_arrays(
            np.append(block_starts, len(batch)), batch["line"]
        )
        blocks = batch.select(_SPLIT_KEY_COLUMNS).take(block_starts)
        yield blocks.append_column("_offset", offsets[block_starts]).append_column(
            "lines", lines
        )


def chunks_to_blocks(chunks_df: DataFrame) -> DataFrame:
    """Convert stored download chunks (``file_name``, ``chunk_no``, ``body``) to blocks of lines.

    Chunks are numbered from 0 and end on line boundaries. Any other columns are file metadata.
    """
    blocks_df = spread(chunks_df).selectExpr(
        "xxhash64(* EXCEPT (chunk_no, body)) AS _file",
        "bigint(chunk_no) AS _piece",
        "0L AS _offset",
        "body",
    )
    blocks_df = evaluate_once(
        blocks_df, "lines", F.expr(_body_lines_sql("_piece = 0"))
    ).drop("body")
    files_df = chunks_df.filter("chunk_no = 0").drop("chunk_no", "body")
    return _assign_line_offsets(blocks_df, files_df, known_by=files_df.columns)


def _assign_line_offsets(
    blocks_df: DataFrame, files: DataFrame, known_by: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Convert split-relative offsets to file offsets, and attach file metadata and headers.

    Blocks are matched to ``files`` on ``_file``, a hash of the ``known_by`` columns.
    """
    file_window = Window.partitionBy("_file")
    splits_df, split_stats = checkpoint_measured(
        blocks_df.selectExpr(
            *_SPLIT_KEY_COLUMNS,
            "array_size(lines) AS n",
            "get(lines, 0) AS top",
            "_offset",
        )
        .filter("n > 0")
        .groupBy(*_SPLIT_KEY_COLUMNS)
        .agg(F.sum("n").alias("n"), F.min_by("top", "_offset").alias("top"))
        .select(
            *_SPLIT_KEY_COLUMNS,
            "n",
            (F.sum("n").over(file_window.orderBy("_piece")) - F.col("n")).alias(
                "_earlier"
            ),
            F.first("top").over(file_window.orderBy("_piece")).alias("first_line"),
            (F.sum("n").over(file_window) > 1).alias("_has_data"),
        ),
        lines=F.expr("coalesce(sum(n), 0)"),
        largest=F.expr("coalesce(max(n), 0)"),
    )
    parallelism = blocks_df.sparkSession.sparkContext.defaultParallelism
    if split_stats["largest"] > 2 * split_stats["lines"] / parallelism:
        # Rebalance: an unsplittable compressed file or a few small files would leave most cores idle.
        blocks_df = blocks_df.repartition(parallelism)
    metadata_df = files.withColumn("_file", F.xxhash64(*known_by)).join(
        splits_df.drop("n"), "_file", "left"
    )
    data_blocks_df = blocks_df.join(
        broadcast_if_small_in_bytes(metadata_df.filter("_has_data")), _SPLIT_KEY_COLUMNS
    ).select(
        *files.columns,
        "first_line",
        F.expr("greatest(_earlier + _offset - 1, 0) AS lines_before"),
        F.expr(
            "IF(_earlier + _offset = 0, slice(lines, 2, array_size(lines)), lines) AS lines"
        ),
    )
    empty_blocks_df = metadata_df.filter("_has_data IS NOT TRUE").select(
        *files.columns, "first_line", F.lit(0), F.array()
    )
    return data_blocks_df.filter("array_size(lines) > 0").union(empty_blocks_df)


def bodies_to_blocks(
    files: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Split files whose full text is in ``body`` into blocks of lines.

    Short files are processed in the scan stage. Blocks after a file's first are repartitioned.
    """
    block_size = lines_per_block

    def build_blocks(files_df: DataFrame, starts_sql: str) -> DataFrame:
        block_sql = f"start -> (bigint(start) AS lines_before, slice(_all, start + 2, {block_size}) AS lines)"
        return (
            evaluate_once(files_df, "_all", F.expr(_body_lines_sql("true")))
            .withColumn("first_line", F.get("_all", 0))
            .selectExpr("*", f"inline(transform({starts_sql}, {block_sql}))")
            .drop("body", "_all")
        )

    remaining_starts_sql = (
        f"array_remove(sequence(0, greatest(array_size(_all) - 2, 0), {block_size}), 0)"
    )
    remaining_blocks_df = build_blocks(
        files.filter(F.octet_length("body") > 2 * block_size), remaining_starts_sql
    )
    first_blocks_df = spread(build_blocks(files, "array(0)"), scan=files)
    return first_blocks_df.union(
        remaining_blocks_df.repartition(
            files.sparkSession.sparkContext.defaultParallelism
        )
    )
