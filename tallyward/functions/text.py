"""Parse numbers and dates and build keys from the text columns of published tables."""

import codecs
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.names import ColumnOrName, as_column


def convert(column: ColumnOrName, dtype: str) -> Column:
    """Cast to ``dtype``, returning null for invalid values instead of failing the job."""
    return as_column(column).try_cast(dtype)


def parse_count(column: ColumnOrName, max_digits: int = 15) -> Column:
    """Parse a count, ignoring commas. Suppression markers and other text become null."""
    digits = F.replace(as_column(column), F.lit(","))
    return convert(
        F.regexp_extract(digits, rf"\A[0-9]{{1,{max_digits}}}\z", 0), "bigint"
    )


def parse_percent(column: ColumnOrName) -> Column:
    """Parse a percentage such as ``83.4%`` to 83.4, returning null for any other format."""
    return convert(
        F.regexp_extract(as_column(column), r"\A([0-9]+(?:\.[0-9]+)?)%\z", 1), "double"
    )


def strip_pattern(column: ColumnOrName, pattern: str) -> Column:
    """Remove all matches of a regular expression."""
    return F.regexp_replace(as_column(column), pattern, "")


def concat_key(*parts: ColumnOrName, sep: str = "") -> Column:
    """Build a composite string key. Unlike ``concat_ws``, returns null if any part is null."""
    exprs = [
        expr for part in parts for expr in (F.lit(sep), as_column(part).cast("string"))
    ]
    return F.concat(*exprs[1:])


def padded_key(widths: Mapping[str, int]) -> Column:
    """Concatenate integer columns, each zero-padded to its width. Returns null if any is null.

    Longer numbers are never truncated. A minus sign precedes the padding and counts towards the
    width.
    """
    return F.concat(
        *[_zero_pad(as_column(name), width) for name, width in widths.items()]
    )


def _zero_pad(number: Column, width: int) -> Column:
    text = number.cast("string")
    zeros = F.repeat(F.lit("0"), width - F.length(text))
    return F.overlay(text, zeros, F.when(number < 0, 2).otherwise(1), 0)


def academic_year_start(label: ColumnOrName) -> Column:
    """Return 1 January of the leading year in a label like ``2020-21``, or null if it has none."""
    year = convert(F.regexp_extract(as_column(label), r"\A[1-9][0-9]{3}", 0), "int")
    return F.make_date(year, F.lit(1), F.lit(1))


def decode_text(column: ColumnOrName, encoding: str = "utf-8") -> Column:
    """Decode bytes to a string, substituting the replacement character for invalid bytes.

    Supports UTF-8 and single-byte extensions of ASCII. Other encodings raise ``ValueError`` because
    they cannot be split into lines before decoding.
    """
    if codecs.lookup(encoding).name in ("utf-8", "utf-8-sig"):
        return F.make_valid_utf8(as_column(column).cast("string"))
    decoder = codecs.getincrementaldecoder(encoding)
    characters = [decoder("replace").decode(bytes([byte])) for byte in range(256)]
    # Spark supports few encodings, so decode as Latin-1 and translate the characters that differ.
    char_map = {
        chr(byte): char for byte, char in enumerate(characters) if char != chr(byte)
    }
    if any(source.isascii() or len(target) != 1 for source, target in char_map.items()):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
        )
    latin1 = F.decode(as_column(column).cast("binary"), "ISO-8859-1")
    return (
        F.translate(latin1, "".join(char_map), "".join(char_map.values()))
        if char_map
        else latin1
    )
