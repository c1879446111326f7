"""Track large files that are downloaded in parallel, one byte range per task.

A *segment* contains the lines that start within its byte range, so concatenating a file's segments
reproduces it exactly. Segments are keyed by file version and size. An interrupted download can
therefore reuse them, but never if the file has changed in the meantime.

The last row of a segment records whether it completed and how many chunks it has. All download
state is derived from those rows, without reading or collecting chunk bodies.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyward.operators.reshape import union_by_name
from tallyward.runtime import broadcast_if_small_in_bytes

SEGMENT_BYTES = 32 << 20

FILE_KEY_COLUMNS = ["url", "version", "size", "segment_bytes"]
SEGMENT_KEY_COLUMNS = [*FILE_KEY_COLUMNS, "segment_no"]

_SEGMENT_COUNT_SQL = "((size + segment_bytes - 1) DIV segment_bytes)"


def find_missing_segments(
    files_df: DataFrame, chunks_df: DataFrame | None
) -> DataFrame:
    """Return the keys of the segments of ``files_df`` not yet completed in ``chunks_df``."""
    segments_df = files_df.selectExpr(
        *FILE_KEY_COLUMNS,
        f"explode(sequence(0, {_SEGMENT_COUNT_SQL} - 1)) AS segment_no",
    )
    return (
        segments_df
        if chunks_df is None
        else segments_df.join(
            _filter_completed_segments(chunks_df), SEGMENT_KEY_COLUMNS, "anti"
        )
    )


def find_complete_files(chunks_df: DataFrame) -> DataFrame:
    """Return the keys of the files whose segments have all been downloaded."""
    segment_counts_df = (
        _filter_completed_segments(chunks_df).groupBy(FILE_KEY_COLUMNS).count()
    )
    return segment_counts_df.filter(f"count = {_SEGMENT_COUNT_SQL}").select(
        FILE_KEY_COLUMNS
    )


def assemble_segments(
    files_df: DataFrame, chunks_df: DataFrame, attempt: int
) -> DataFrame:
    """Reassemble the chunks of each file in ``files_df`` as if they came from a single response.

    Chunks are renumbered across the file and get its columns and its latest segment's fetch time.
    A file with failed segments in this ``attempt`` yields only the first such segment's error row.
    """
    file_window = Window.partitionBy(FILE_KEY_COLUMNS)
    chunk_count = F.col("chunk_no") + 1
    segments_df = _filter_completed_segments(chunks_df).join(
        files_df.join(find_complete_files(chunks_df), FILE_KEY_COLUMNS),
        FILE_KEY_COLUMNS,
    )
    offsets_df = segments_df.select(
        *files_df.columns,
        "segment_no",
        "attempt",
        (
            F.sum(chunk_count).over(file_window.orderBy("segment_no")) - chunk_count
        ).alias("chunks_before"),
        F.max("fetched_at").over(file_window).alias("fetched_at"),
    )
    file_level_columns = {
        "chunk_no": F.expr("chunks_before + chunk_no"),
        "is_last": F.expr(f"is_last AND segment_no = {_SEGMENT_COUNT_SQL} - 1"),
    }
    assembled_df = (
        chunks_df.drop("fetched_at")
        .join(
            broadcast_if_small_in_bytes(offsets_df), [*SEGMENT_KEY_COLUMNS, "attempt"]
        )
        .withColumns(file_level_columns)
        .drop("segment_no", "attempt", "chunks_before")
    )
    failed_df = (
        chunks_df.filter(f"error_text IS NOT NULL AND attempt = {attempt}")
        .groupBy(FILE_KEY_COLUMNS)
        .agg(
            F.expr(
                "min_by((fetched_at, http_status, error_text), segment_no) AS failure"
            )
        )
        .join(files_df, FILE_KEY_COLUMNS)
        .selectExpr(*files_df.columns, "failure.*", "0L AS chunk_no", "true AS is_last")
    )
    return union_by_name(assembled_df, failed_df)


def _filter_completed_segments(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.filter("is_last AND error_text IS NULL")
