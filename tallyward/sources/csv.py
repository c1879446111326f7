"""Read and write CSV for statistical tools: a header, ``NA`` for null and ``Inf`` for infinity."""

import math
import posixpath
from collections.abc import Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.functions.names import as_column, quoted, schema_ddl
from tallyward.runtime import (
    broadcast_if_small_in_bytes,
    checkpoint,
    collect_bounded,
    evaluate_once,
    create_small_dataframe,
)
from tallyward.sources.folder import Folder

MAX_FILES = 1_000_000

DIALECT = {
    "header": "true",
    "nullValue": "NA",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from values containing a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_READ_OPTIONS = {
    **DIALECT,
    "positiveInf": "Inf",
    "negativeInf": "-Inf",
    "mode": "FAILFAST",
    # Despite the name, disabling this makes Spark validate each file's header against the schema.
    "enforceSchema": "false",
}


def read_csv_table(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: Mapping[str, str] | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files with the same header, skipping blank lines and failing on malformed ones.

    Columns in ``schema`` are matched by name, ignoring case and order, and a missing column raises
    an error. Without a schema all columns are read as strings to preserve leading zeros in codes.
    ``options`` are passed to Spark's CSV reader.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw_df = spark.read.options(**_READ_OPTIONS | options).csv(paths)
    if schema is None:
        return raw_df
    header = {name.lower(): name for name in raw_df.columns}
    missing_columns = [name for name in schema if name.lower() not in header]
    if missing_columns:
        raise ValueError(
            f"{', '.join(paths)} lacks the required columns {missing_columns}"
        )
    declared_fields = {name.lower(): (name, dtype) for name, dtype in schema.items()}
    file_schema = dict(
        declared_fields.get(key, (name, "string")) for key, name in header.items()
    )
    typed_df = (
        spark.read.options(**_READ_OPTIONS | options)
        .schema(schema_ddl(file_schema))
        .csv(paths)
    )
    return typed_df.selectExpr(*map(quoted, schema))


def read_written_csv(
    spark: SparkSession, paths: Sequence[str], schema: Mapping[str, str]
) -> DataFrame:
    """Read :func:`write_csv_table` output. Values round-trip, except that "NA" becomes null."""
    reader = spark.read.options(**_READ_OPTIONS, multiLine="true", lineSep="\n")
    return reader.schema(schema_ddl(schema)).csv(list(paths))


def with_file_position(df: DataFrame, column_name: str) -> DataFrame:
    """Add a 1-based row number to :func:`read_written_csv` output, ordering files by name.

    Rows get their IDs in the task that reads the file. Only per-file statistics are collected, so
    the rows themselves are never sorted or collected.
    """
    indexed_df = checkpoint(
        df.withColumns(
            {"_file": F.input_file_name(), "_id": F.monotonically_increasing_id()}
        )
    )
    stats_df = indexed_df.groupBy("_file").agg(F.count("*"), F.max("_id"))
    # Spark only pads part numbers to five digits, so sort by name length first.
    file_stats = sorted(
        collect_bounded(stats_df, MAX_FILES, "files"),
        key=lambda row: (len(row[0]), row),
    )
    cumulative_rows, offsets = 0, []
    for file, row_count, last_id in file_stats:
        cumulative_rows += row_count
        offsets.append((file, cumulative_rows - last_id))
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, {"_file": "string", "_offset": "bigint"}
    )
    # Paths can be long, so only their hashes are broadcast.
    path_hash = {"_file": F.xxhash64("_file")}
    joined_df = indexed_df.withColumns(path_hash).join(
        F.broadcast(offsets_df.withColumns(path_hash)), "_file"
    )
    return joined_df.select(
        (F.col("_id") + F.col("_offset")).alias(column_name), *df.columns
    )


def write_csv_table(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV part files with headers to a new directory. File names sort in row order.

    Each task writes its own part file. Null is written as an unquoted NA and the string "NA" is
    quoted. ``single_file`` coalesces to one partition, so use it only for small results.
    """
    null_marker = DIALECT["nullValue"]

    def format_field(name: str, dtype: str) -> Column:
        value = as_column(name)
        if dtype in ("double", "float"):
            value = _format_float(value)
        elif dtype.startswith("timestamp"):
            value = F.to_csv(F.struct(value), DIALECT)
        # The writer cannot force quotes on a specific value, but it writes nullValue verbatim.
        # Swap null and the string NA before writing so that only the string ends up quoted.
        text = F.nullif(value.cast("string"), F.lit(null_marker))
        return F.when(as_column(name).isNull(), null_marker).otherwise(text).alias(name)

    output_df = df.select(*starmap(format_field, df.dtypes))
    output_df = output_df.coalesce(1) if single_file else output_df
    write_options = {
        "nullValue": f'"{null_marker}"',
        "emptyValue": '""',
        "lineSep": "\n",
    }
    output_df.write.options(**DIALECT | write_options).csv(path)


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Write a small DataFrame to the single file ``path``, preserving order and quoting strings.

    An unquoted NA is null and a quoted "NA" is a string. The file is written atomically and
    overwrites any existing file.
    """

    def format_field(name: str, dtype: str) -> Column:
        value = as_column(name)
        if dtype == "string":
            value = F.concat(
                F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
            )
        text = (
            _format_float(value)
            if dtype in ("double", "float")
            else value.cast("string")
        )
        return F.coalesce(text, F.lit(DIALECT["nullValue"]))

    record = F.concat_ws(",", *starmap(format_field, df.dtypes))
    records_df = df.select(F.monotonically_increasing_id(), record)
    header_line = ",".join('"' + name.replace('"', '""') + '"' for name in df.columns)
    header_df = create_small_dataframe(
        df.sparkSession, [(-1, header_line)], {"place": "bigint", "line": "string"}
    )
    lines_df = (
        header_df.union(records_df)
        .repartition(1)
        .sortWithinPartitions("place")
        .select("line")
    )

    parent, name = posixpath.split(path)
    folder = Folder(df.sparkSession, parent or ".")
    staging_dir = folder.new_subfolder("_draft")
    try:
        lines_df.write.text(f"{folder.path}/{staging_dir}")
        (part_file,) = [
            file for file in folder.names(staging_dir) if file.startswith("part-")
        ]
        folder.publish_file(f"{staging_dir}/{part_file}", name)
    finally:
        folder.discard_if_own(staging_dir)


def read_quoted_csv(
    spark: SparkSession, paths: Sequence[str], schema: Mapping[str, str]
) -> DataFrame:
    """Read the output of :func:`write_csv_table` or :func:`write_quoted_csv` losslessly.

    Spark's CSV reader strips quotes before checking for NA, so fields are parsed with a regex.
    """
    raw_values = [
        F.nullif(F.col("fields")[index], F.lit("NA")) for index in range(len(schema))
    ]
    unquoted = [F.regexp_replace(value, r'\A"|"\z', "") for value in raw_values]
    unescaped = [F.replace(text, F.lit('""'), F.lit('"')) for text in unquoted]
    field_pattern = F.lit(r'((?:"[^"]*+")++|[^,]*+),')
    fields = F.regexp_extract_all(F.concat("record", F.lit(",")), field_pattern)
    return evaluate_once(
        _read_records(spark, paths, list(schema)), "fields", fields
    ).select(
        *[text.cast(schema[name]).alias(name) for name, text in zip(schema, unescaped)]
    )


def _read_records(
    spark: SparkSession, paths: Sequence[str], column_names: Sequence[str]
) -> DataFrame:
    """Return the raw text of each ``record``, excluding headers. File splits are read by line.

    Usually each record is one line and only the header matches the column names. A first pass finds
    the files where this does not hold, and only their lines are sorted and reassembled.
    """
    lines_df = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS piece",
        "value AS record",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd_quotes""",
    )
    matches_header = F.replace("record", F.lit('"')) == ",".join(column_names)
    needs_reassembly = (F.count_if(matches_header) != 1) | (F.sum("odd_quotes") > 0)
    files_df = lines_df.groupBy("file").agg(needs_reassembly.alias("is_tangled"))
    irregular_files_df = broadcast_if_small_in_bytes(
        files_df.filter("is_tangled").select("file")
    )
    if irregular_files_df.isEmpty():
        return lines_df.filter(~matches_header).select("record")

    file_window = Window.partitionBy("file").orderBy("piece", "id")
    is_record_start = (
        F.sum("odd_quotes").over(file_window) - F.col("odd_quotes")
    ) % 2 == 0
    reassembled_df = (
        lines_df.withColumn("id", F.monotonically_increasing_id())
        .join(irregular_files_df, "file", "semi")
        .withColumn("opens_record", is_record_start)
        .withColumn("record_no", F.count_if("opens_record").over(file_window))
        .filter("record_no > 1")
        .groupBy("file", "record_no")
        .agg(F.expr("sort_array(collect_list((piece, id, record))).record AS lines"))
        .select(F.array_join("lines", "\n"))
    )
    return (
        lines_df.filter(~matches_header)
        .join(irregular_files_df, "file", "anti")
        .select("record")
        .union(reassembled_df)
    )


def _format_float(value: Column) -> Column:
    infinity_text = F.when(value == math.inf, "Inf").when(value == -math.inf, "-Inf")
    return infinity_text.otherwise(value.cast("string"))
