"""Extract tables from stored HTML pages.

Spark's string functions cannot handle nested tables, omitted end tags or character entities, so a
lightweight parser runs on each page in the scan stage. It returns plain arrays of cell text, so the
raw HTML is never shuffled.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallyward.functions.names import ColumnOrName, as_column
from tallyward.runtime import limit_python_batches

Table = list[list[str]]
_ARROW_TABLE = pa.list_(pa.list_(pa.string()))

# As Python objects, cells use several times the memory of their HTML. Results are yielded to Spark
# after roughly this many characters of HTML, regardless of the number of pages in a batch.
CHARACTERS_PER_SLICE = 1 << 18

# Matches one markup token and the text after it, as (plain cells, script or style, tag, attributes,
# text). Most cells contain only text, and consecutive ones are matched as a single token.
_TOKEN_PATTERN = re.compile(
    r"""(?: ((?: <[tT][dhDH] (?:\ [a-z]++="[^"<>]*+")*+ > [^<&>]*+ </[tT][dhDH]> )++)
          | <!--.*?(?:-->|\Z)
          | <(?i:(script|style)(?=[\s/>]).*?(?:</\2\s*>|\Z))
          | <(/?[A-Za-z][^\s/>]*+) ([^>=]*+ (?:=\s*+ (?:"[^"]*+"|'[^']*+'|) [^>=]*+)*+) >?
          | <[!?/][^>]*+>?
        )
        ([^<]*+ (?:<(?![A-Za-z/!?]) [^<]*+)*+)""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_PLAIN_TEXT_PATTERN = re.compile(r">([^<]*+)</")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_ROW_END_TAGS = frozenset(
    {"/tr", "thead", "/thead", "tbody", "/tbody", "tfoot", "/tfoot"}
)


def extract_html_tables(
    pages_df: DataFrame, html_column: str, table_ids: Mapping[str, str]
) -> DataFrame:
    """Replace the HTML column with one table column per ``{column: element id}`` entry.

    Each column holds the first table with that id, or null if the page has none. A table is an
    array of rows, including the header, and a row is an array of its own cells' text, trimmed and
    with entities decoded. Markup in comments and scripts is ignored.

    Unless a limit is already configured, this caps Python worker batches at 8 MB for the rest of
    the session, so that worker memory does not grow with the number of pages in a task.
    """
    limit_python_batches(pages_df.sparkSession)
    passthrough_fields = [
        field for field in pages_df.schema if field.name != html_column
    ]
    table_type = ArrayType(ArrayType(StringType()))
    schema = StructType(
        [*passthrough_fields, *[StructField(name, table_type) for name in table_ids]]
    )
    columns = list(table_ids)
    element_ids = list(table_ids.values())

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for output_batch, pages in _iter_page_slices(batch, html_column):
                parsed_pages = [parse_tables(page, element_ids) for page in pages]
                for column, element_id in zip(columns, element_ids, strict=True):
                    tables = [
                        page_tables.get(element_id) for page_tables in parsed_pages
                    ]
                    output_batch = output_batch.append_column(
                        column, pa.array(tables, _ARROW_TABLE)
                    )
                yield output_batch

    return pages_df.mapInArrow(parse_batches, schema)


def _iter_page_slices(
    batch: pa.RecordBatch, html_column: str
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield slices of a batch as (non-HTML columns, HTML pages), without splitting any page."""
    passthrough_batch = batch.drop_columns([html_column])
    pages, char_count = [], 0
    for end, page in enumerate(batch[html_column], start=1):
        pages.append(page.as_py() or "")
        char_count += len(pages[-1])
        if char_count >= CHARACTERS_PER_SLICE or end == len(batch):
            yield passthrough_batch.slice(end - len(pages), len(pages)), pages
            pages, char_count = [], 0


def data_rows(table: ColumnOrName) -> Column:
    """Return the rows of an extracted table, excluding the header."""
    return F.slice(as_column(table), 2, F.array_size(as_column(table)))


def first_data_cell(table: ColumnOrName) -> Column:
    """Return the first cell below the header, used as the page label, or null if there is none."""
    return F.get(F.flatten(data_rows(table)), 0)


def explode_table_cells(tables_df: DataFrame, table_column: str) -> DataFrame:
    """Explode data cells into 1-based ``row_no``/``col_no``, ``header_text`` and ``cell_text``."""
    other_columns = [name for name in tables_df.columns if name != table_column]
    return (
        tables_df.select(
            *other_columns, F.get(table_column, 0).alias("_header"), table_column
        )
        .select(
            *other_columns,
            "_header",
            F.posexplode(data_rows(table_column)).alias("_row", "_cells"),
        )
        .select(
            *other_columns,
            "_header",
            "_row",
            F.posexplode("_cells").alias("_place", "cell_text"),
        )
        .select(
            *other_columns,
            (F.col("_row") + 1).alias("row_no"),
            (F.col("_place") + 1).alias("col_no"),
            F.get("_header", "_place").alias("header_text"),
            "cell_text",
        )
    )


def parse_tables(page: str, element_ids: Sequence[str]) -> dict[str, Table]:
    """Parse the first table matching each element id on a page, at any nesting depth."""
    tokens = _TOKEN_PATTERN.findall(page)
    tables: dict[str, Table] = {}
    for position, (_, _, tag, attributes, _) in enumerate(tokens):
        if attributes and tag.lower() == "table":
            element_id = _parse_element_id(attributes)
            if element_id in element_ids and element_id not in tables:
                tables[element_id] = _parse_rows(tokens[position + 1 :])
    return tables


def _parse_element_id(attributes: str) -> str | None:
    for name, *value in _ATTRIBUTE_PATTERN.findall(attributes):
        if name.lower() == "id":
            return unescape("".join(value))
    return None


def _parse_rows(tokens: Sequence[tuple[str, ...]]) -> Table:
    """Parse rows until the table ends, flattening nested tables into the enclosing cell's text."""
    rows, row, cell, depth = [], None, None, 0
    for plain_cells, _, tag, _, text in tokens:
        tag = tag.lower()
        if depth:
            depth += (tag == "table") - (tag == "/table")
            text = "".join(_PLAIN_TEXT_PATTERN.findall(plain_cells)) + text
        elif plain_cells or tag == "td" or tag == "th":
            if row is None:
                rows.append(row := [])
            # Plain cells are already complete; other cells accumulate a list of text fragments.
            cell = None if plain_cells else []
            row += _PLAIN_TEXT_PATTERN.findall(plain_cells) if plain_cells else [cell]
        elif tag == "tr":
            row, cell = [], None
            rows.append(row)
        elif tag in _ROW_END_TAGS:
            row = cell = None
        elif tag == "/td" or tag == "/th":
            cell = None
        elif tag == "table":
            depth = 1
        elif tag == "/table":
            break
        if cell is not None:
            cell.append(unescape(text))
    return [[_cell_text(cell) for cell in row] for row in rows]


def _cell_text(cell: str | list[str]) -> str:
    return (cell if isinstance(cell, str) else "".join(cell)).strip()
