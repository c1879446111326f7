"""Parse delimited text files whose separator and columns vary between files.

Spark's CSV reader supports only one dialect and column order per read. Files are therefore split
into blocks of lines that carry their file's header (see ``lines``) and parsed here with built-in
string functions. Separators, column names and types are inferred unless the caller specifies them.

The first non-empty line is the header, and multiline records are not supported. A field starting
with a double quote extends to its closing quote, and quotes inside it are escaped by doubling.
"""

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyward.functions import case_when, convert, decode_position, replace_values
from tallyward.operators.columns import HEADER_STYLES, HeaderStyle, unpack_array
from tallyward.operators.shares import with_group_summary
from tallyward.runtime import collect_bounded, evaluate_once
from tallyward.sources.lines import (
    LINES_PER_BLOCK,
    Paths,
    bodies_to_blocks,
    read_line_blocks,
)

log = logging.getLogger(__name__)

# Candidate separators, in tie-breaking order.
SEPARATORS = {"tab": "\t", "comma": ",", "pipe": "|", "semicolon": ";"}
NULL_MARKERS = ("", "NA")
# An asterisk marks a count that was suppressed because it is too small to publish.
NULL_OR_SUPPRESSED_MARKERS = (*NULL_MARKERS, "*")
# Default column limit per table, far beyond what Spark handles well.
MAX_COLUMNS = 10_000

# Ordered from narrowest to widest. A column gets the widest type that any of its values requires.
COLUMN_TYPES = ("empty", "integer", "double", "string")
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*)"
# An integer column is stored as the first of these types that can represent all its values.
_INTEGER_TYPES = ("bigint", "decimal(38,0)", "string")

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'

# Maps column names to types. None means the type should be inferred.
DeclaredTypes = Mapping[str, str | None]


def with_layout(
    files_df: DataFrame, lines_per_block: int = LINES_PER_BLOCK, sep: str | None = None
) -> DataFrame:
    """Return blocks of data ``lines`` with their file's ``separator`` and parsed ``header``.

    ``files_df`` holds either whole files in ``body`` or existing blocks. Unless ``sep`` is given,
    the separator is the most frequent candidate in the header, regardless of file name. Candidates
    are stored by name, such as "tab". Both columns are null for a file with no lines.
    """
    blocks_df = (
        bodies_to_blocks(files_df, lines_per_block)
        if "body" in files_df.columns
        else files_df
    )
    blocks_df = evaluate_once(
        blocks_df, "separator", _resolve_separator("first_line", sep)
    )
    return evaluate_once(blocks_df, "header", _split_fields("first_line")).drop(
        "first_line"
    )


def _resolve_separator(header_column: str, sep: str | None) -> Column:
    if sep is None:
        stripped_lengths = [
            F.length(F.replace(header_column, F.lit(char)))
            for char in SEPARATORS.values()
        ]
        most_frequent_position = F.array_position(
            F.array(*stripped_lengths), F.least(*stripped_lengths)
        ).cast("int")
        return decode_position(most_frequent_position - 1, SEPARATORS)
    char = SEPARATORS.get(sep, sep)
    if len(char) != 1 or char in '"\r\n':
        raise ValueError(
            f"a separator is one character, no quote or line end, unlike {sep!r}"
        )
    separator_names = {candidate: name for name, candidate in SEPARATORS.items()}
    return F.when(F.isnotnull(header_column), separator_names.get(char, char))


def name_columns(blocks_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the leading columns of every file to ``names``, overriding its header.

    A file with fewer columns fails the job, since either its separator or the names are wrong.
    """
    if not names:
        return blocks_df
    remaining_names = F.slice("header", len(names) + 1, F.array_size("header"))
    error_prefix = F.lit(f"{len(names)} columns were declared, but a header has only ")
    error = F.raise_error(F.concat(error_prefix, F.col("header").cast("string")))
    header = F.when(F.array_size("header") < len(names), error)
    return evaluate_once(
        blocks_df,
        "header",
        header.otherwise(F.concat(F.lit(list(names)), remaining_names)),
    )


def normalize_header(
    blocks_df: DataFrame, style: HeaderStyle, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Normalize the column names in ``header`` to ``style``, then apply ``aliases``."""

    def normalize_name(name: Column) -> Column:
        for pattern, replacement in HEADER_STYLES[style]:
            name = F.regexp_replace(name, pattern, replacement)
        return replace_values(name, aliases or {})

    return evaluate_once(blocks_df, "header", F.transform("header", normalize_name))


def split_records(blocks_df: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Parse the output of :func:`with_layout` into one row per data line.

    Each row has a 1-based ``line_no``, the raw ``line``, its ``fields`` and a ``problem``, which is
    null for valid lines. With ``keep_empty_files``, a file with no data lines produces one row in
    which all four are null.
    """
    lines_df = evaluate_once(
        _explode_data_lines(blocks_df, keep_empty_files),
        "fields",
        _split_fields("line"),
    )
    return lines_df.withColumn("problem", _line_error(F.array_size("fields")))


def check_lines(blocks_df: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Validate lines like :func:`split_records`, counting ``fields`` without materializing them."""
    lines_df = evaluate_once(
        _explode_data_lines(blocks_df, keep_empty_files), "_width", _field_count("line")
    )
    return lines_df.withColumn("problem", _line_error(F.col("_width"))).drop("_width")


def _explode_data_lines(blocks_df: DataFrame, keep_empty_files: bool) -> DataFrame:
    explode = F.posexplode_outer if keep_empty_files else F.posexplode
    return (
        blocks_df.select("*", explode("lines").alias("line_no", "line"))
        .withColumn("line_no", F.expr("lines_before + line_no + 1"))
        .drop("lines", "lines_before")
    )


def _line_error(field_count: Column) -> Column:
    return case_when(
        [
            (_has_open_quote("line"), "unclosed quote"),
            (field_count < F.array_size("header"), "too few fields"),
            (field_count > F.array_size("header"), "too many fields"),
        ]
    )


def select_fields(
    blocks_df: DataFrame,
    column_mapping: Mapping[str, str],
    keep: Sequence[str] = (),
    missing: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Return valid lines with the ``keep`` columns and a string per ``{column: header name}``.

    Each name is looked up once per file, using the first match if it is duplicated. Values are
    trimmed, and are null if they match a ``missing`` marker or the file has no such column.
    """
    header_names = F.lit(list(column_mapping.values())).cast("array<string>")
    indices = F.transform(
        header_names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    values = F.transform("_places", lambda index: _extract_field(index, missing))
    return (
        split_records(evaluate_once(blocks_df, "_places", indices))
        .filter("problem IS NULL")
        .transform(unpack_array, values, list(column_mapping), keep)
    )


def _extract_field(index: Column, missing: Sequence[str]) -> Column:
    text = F.trim(F.get("fields", index))
    return F.when(~text.isin(*missing), text)


def detect_column_types(
    blocks_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Infer the type of every header column from the valid lines, per ``group_by`` group.

    ``file_count`` is the number of files with the column and ``value_count`` its non-null count.
    ``missing_count`` counts valid lines with no value, including those in files without the column.
    Numbers with redundant leading zeros are treated as codes and make the column a string.
    ``stored_as`` is the Spark type; integers fall back to string only beyond 38 digits.
    """
    cells_df = (
        split_records(blocks_df, keep_empty_files=True)
        .withColumn("good", F.expr("line IS NOT NULL AND problem IS NULL"))
        .withColumn("opens_file", F.expr("line_no IS NULL OR line_no = 1"))
        .select("*", F.posexplode("header").alias("place", "column_name"))
        .filter("array_position(header, column_name) = place + 1")
        .withColumn(
            "value",
            F.when(
                F.col("good"),
                _extract_field(F.col("place"), NULL_OR_SUPPRESSED_MARKERS),
            ),
        )
    )
    column_stats_df = cells_df.groupBy(*group_by, "column_name").agg(
        decode_position(F.max(_narrowest_type_index("value")), COLUMN_TYPES).alias(
            "column_type"
        ),
        F.expr("count_if(opens_file) AS file_count"),
        F.expr("count(value) AS value_count"),
        decode_position(F.max(_integer_type_index("value")), _INTEGER_TYPES).alias(
            "stored_as"
        ),
        F.expr("avg(IF(opens_file, place, NULL)) AS usual_place"),
        F.expr("count_if(good AND place = 0) AS _lines_begun"),
    )
    with_totals_df = with_group_summary(
        column_stats_df, group_by, {"_lines": F.sum("_lines_begun")}, small_groups=True
    )
    missing_count = F.col("_lines") - F.col("value_count")
    storage_type = F.expr(
        "decode(column_type, 'integer', stored_as, 'double', 'double', 'string')"
    )
    profile_df = with_totals_df.withColumns(
        {"missing_count": missing_count, "stored_as": storage_type}
    )
    return profile_df.drop("_lines", "_lines_begun")


def _integer_type_index(column: str) -> Column:
    """Return the index of the first type in ``_INTEGER_TYPES`` that can represent the integer."""
    type_cases = [
        (convert(column, dtype).isNotNull(), index)
        for index, dtype in enumerate(_INTEGER_TYPES)
    ]
    # Failed casts are slow, so skip values of up to 18 digits, which always fit in 64 bits.
    return F.when(
        F.col(column).rlike(r"\A-?[0-9]{19}"), case_when(type_cases)
    ).otherwise(0)


def _narrowest_type_index(column: str) -> Column:
    """Return the index of the first type in ``COLUMN_TYPES`` that can represent the value."""
    value = F.col(column)
    return case_when(
        [
            (value.isNull(), COLUMN_TYPES.index("empty")),
            (value.rlike(rf"\A{_INTEGER_PATTERN}\z"), COLUMN_TYPES.index("integer")),
            (
                value.rlike(rf"\A{_INTEGER_PATTERN}\.[0-9]+\z"),
                COLUMN_TYPES.index("double"),
            ),
        ],
        default=COLUMN_TYPES.index("string"),
    )


def cast_records(
    blocks_df: DataFrame,
    columns: Sequence[Row],
    keep: Mapping[str, str] | None = None,
    declared_types: Mapping[str, str] | None = None,
    unfit_column: str | None = None,
) -> DataFrame:
    """Cast the fields of valid lines using the rows returned by :func:`detect_column_types`.

    ``keep`` maps file or line columns to output names; these come first in the result. Spark column
    names are case-insensitive, so the later of two colliding names gets a suffix.

    ``declared_types`` override inferred types by column name. In those columns an asterisk is not
    treated as a suppression marker, and values that fail to cast become null. ``unfit_column``
    names an optional last column that counts the cast failures in each row.
    """
    keep, declared_types = keep or {}, declared_types or {}
    trailing_names = [unfit_column] if unfit_column else []
    output_names = list(keep.values())
    used_names = {name.lower() for name in (*keep.values(), *trailing_names)}
    columns = sorted(
        columns, key=lambda column: (column.usual_place, column.column_name)
    )
    column_mapping = {}
    typed_columns = []
    failure_flags = []
    for index, column in enumerate(columns):
        name, field = column.column_name or "X", f"_field_{index}"
        while name.lower() in used_names:
            name += ".1"
        output_names.append(name)
        used_names.add(name.lower())
        column_mapping[field] = column.column_name
        if column.column_name in declared_types:
            typed_columns.append(convert(field, declared_types[column.column_name]))
            failure_flags.append(
                F.when(F.isnotnull(field) & typed_columns[-1].isNull(), True)
            )
        else:
            unsuppressed_value = F.when(
                ~F.col(field).isin(*NULL_OR_SUPPRESSED_MARKERS), F.col(field)
            )
            typed_columns.append(convert(unsuppressed_value, column.stored_as))
    failure_counts = [
        F.array_size(F.array_compact(F.array(*failure_flags))) for _ in trailing_names
    ]
    fields_df = select_fields(blocks_df, column_mapping, list(keep))
    return fields_df.select(*keep, *typed_columns, *failure_counts).toDF(
        *output_names, *trailing_names
    )


def build_typed_table(
    blocks_df: DataFrame,
    types: DeclaredTypes | None = None,
    keep: Mapping[str, str] | None = None,
    unfit_column: str | None = None,
    max_columns: int = MAX_COLUMNS,
) -> DataFrame:
    """Run :func:`cast_records` with the declared ``types``, inferring all other column types.

    Inference only scans the lines of files with an undeclared column. Declared columns missing from
    every file are appended as nulls. More than ``max_columns`` distinct column names raises an
    error, as this usually indicates missing headers.
    """
    declared_types = {name: dtype for name, dtype in (types or {}).items() if dtype}
    undeclared_names = F.array_except(
        "header", F.lit(list(declared_types)).cast("array<string>")
    )
    inference_df = blocks_df.withColumn(
        "lines", F.when(F.array_size(undeclared_names) > 0, F.col("lines"))
    )
    columns = collect_bounded(detect_column_types(inference_df), max_columns, "columns")
    detected_names = {column.column_name for column in columns}
    missing_columns = [
        Row(column_name=name, usual_place=position, stored_as="string")
        for position, name in enumerate(types or {}, start=max_columns)
        if name not in detected_names
    ]
    return cast_records(
        blocks_df, [*columns, *missing_columns], keep, declared_types, unfit_column
    )


def read_delimited(
    spark: SparkSession,
    paths: Paths,
    sep: str | None = None,
    schema: DeclaredTypes | None = None,
    types: Mapping[str, str] | None = None,
    unfit_column: str | None = None,
    max_columns: int = MAX_COLUMNS,
    encoding: str = "utf-8",
) -> DataFrame:
    """Read delimited files of any size, dropping malformed lines and logging their count.

    Explicit settings override inference, and the rest is still inferred. ``sep`` is a character or
    a key of ``SEPARATORS``. ``schema`` sets the names and types of the leading columns by position,
    and ``types`` overrides individual types by name, for example to keep a code as a string.
    ``encoding`` is never inferred; it can be UTF-8 or any single-byte encoding, such as cp1252.
    """
    blocks_df = with_layout(read_line_blocks(spark, paths, encoding=encoding), sep=sep)
    blocks_df = name_columns(blocks_df, list(schema or ()))
    if malformed_count := check_lines(blocks_df).filter("problem IS NOT NULL").count():
        log.warning(
            "%d lines do not fit their header and are left out", malformed_count
        )
    return build_typed_table(
        blocks_df, {**(schema or {}), **(types or {})}, None, unfit_column, max_columns
    )


def _separator_sql() -> str:
    """Build a SQL expression for the row's separator character."""
    when_clauses = [f"WHEN '{name}' THEN '{char}'" for name, char in SEPARATORS.items()]
    return f"CASE separator {' '.join(when_clauses)} ELSE separator END"


def _pattern_sql(template: str) -> str:
    """Build SQL for the regex ``template``, replacing ``{0}`` with the row's escaped separator."""
    when_clauses = [
        f"WHEN '{name}' THEN r'{template.format(re.escape(char))}'"
        for name, char in SEPARATORS.items()
    ]
    fallback = (
        rf"replace(r'{template}', '{{0}}', r'\x{{' || hex(ascii(separator)) || '}}')"
    )
    return f"CASE separator {' '.join(when_clauses)} ELSE {fallback} END"


def _raw_fields_sql(line: str) -> str:
    """SQL for a line's fields with their quotes on. An unclosed quote runs to the end."""
    pattern = _pattern_sql(f'{{0}}("{_QUOTED_TEXT_PATTERN}"?[^{{0}}]*+|[^{{0}}]*+)')
    return f"regexp_extract_all({_separator_sql()} || {line}, {pattern}, 1)"


def _split_fields(line: str) -> Column:
    """Split a line into unquoted fields, using a plain split as the fast path for most lines.

    Regex parsing is needed only when quotes do more than enclose a field containing no separator.
    """
    simple_field = '(?:"[^"{0}]*+"|[^"{0}]*+)'
    simple_line_pattern = _pattern_sql(rf"\A{simple_field}(?:{{0}}{simple_field})*+\z")
    quoted_pattern = rf"""r'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)'"""
    quoted_text, suffix = (
        f"regexp_extract(raw, {quoted_pattern}, {group})" for group in (1, 2)
    )
    unquoted = f"""replace({quoted_text}, '""', '"') || {suffix}"""
    return F.expr(
        f"""IF(contains({line}, '"') AND NOT {line} RLIKE {simple_line_pattern},
               transform({_raw_fields_sql(line)}, raw -> IF(startswith(raw, '"'), {unquoted}, raw)),
               split(replace({line}, '"'), {_pattern_sql("{0}")}))"""
    )


def _field_count(line: str) -> Column:
    separator_bytes = (
        f"octet_length({line}) - octet_length(replace({line}, {_separator_sql()}))"
    )
    return F.expr(f"""IF(contains({line}, '"'),
               array_size({_raw_fields_sql(line)}),
               ({separator_bytes}) DIV octet_length({_separator_sql()}) + 1)""")


def _has_open_quote(line: str) -> Column:
    complete_field = f'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^{{0}}]*+'
    pattern = _pattern_sql(rf'\A(?:{complete_field}{{0}})*+"{_QUOTED_TEXT_PATTERN}\z')
    return F.expr(f"""contains({line}, '"') AND {line} RLIKE {pattern}""")
