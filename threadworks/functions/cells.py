"""Splitting and decoding the ``comments`` cell of a staged post row.

A cell holds a list of comment records written either as a Python literal (single or
double quotes, ``\\'``, ``\\n``, ``\\xNN``, ``\\uNNNN``, ``\\UNNNNNNNN``, ``None``) or as
JSON. Bodies contain braces, brackets, commas and quotes, so records are cut with a
quote-aware pattern rather than at every ``}``, and each record is decoded on its own:
a bad record never takes its neighbours with it.

Everything runs in the JVM. A record is cut into quoted strings and the text between
them; outside strings a bare ``None`` becomes ``null``, inside strings the Python-only
escapes become JSON ones (``\\xNN`` to ``\\u00NN``, ``\\UNNNNNNNN`` to a UTF-16 surrogate
pair computed with ``conv``), and ``from_json`` with single quotes allowed decodes the
result. Whatever it still cannot parse is marked undecodable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadworks.schemas import COMMENT_RECORD
from threadworks.session import cut_lineage

# One flat record: braces with quoted strings (either quote, backslash escapes) inside.
RECORD_PATTERN = r"""\{(?:[^{}'"]++|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")*+\}"""
# Records one after another from the start of the cell, separated by brackets, commas
# or white space; the chain stops at the first text that is not a whole record.
CHAINED_RECORDS = r"(?s)\G[\s\[,]*(" + RECORD_PATTERN + ")"
# What may remain once the records are taken: separators and the closing bracket.
CLEAN_TAIL = r"^[\s\[,]*\]?\s*$"
# A record's tokens: a quoted string (either quote, backslash escapes), or a run of text
# outside strings.
RECORD_TOKEN = r"""(?s)'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"]++"""
# Pieces of a quoted string: an eight- or two-digit escape, any other escape, plain text.
STRING_PIECE = r"(?s)\\U[0-9a-fA-F]{8}|\\x[0-9a-fA-F]{2}|\\.|[^\\]++|\\"

CORRUPT = "_corrupt"
_JSON_SCHEMA = T.StructType(COMMENT_RECORD.fields + [T.StructField(CORRUPT, T.StringType(), True)])
RECORD_FIELDS = [f.name for f in COMMENT_RECORD.fields]


def split_records(cell) -> Column:
    """The cell's complete records in order, as text."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return F.regexp_extract_all(c, F.lit(CHAINED_RECORDS), 1)


def has_cut_tail(cell) -> Column:
    """True when text after the last complete record is more than separators: a record was cut off."""
    c = F.col(cell) if isinstance(cell, str) else cell
    rest = F.regexp_replace(c, F.lit(CHAINED_RECORDS), F.lit(""))
    return ~rest.rlike(CLEAN_TAIL)


def _u4(code: Column) -> Column:
    return F.concat(F.lit("\\u"), F.lpad(F.lower(F.hex(code)), 4, "0"))


def _json_escape(piece: Column) -> Column:
    """One piece of a quoted string, with a Python-only escape rewritten as JSON."""
    cp = F.conv(F.substring(piece, 3, 8), 16, 10).cast("long")
    astral = cp - F.lit(0x10000)
    pair = F.concat(
        _u4(F.lit(0xD800) + F.shiftright(astral, 10)),
        _u4(F.lit(0xDC00) + astral.bitwiseAND(F.lit(0x3FF))),
    )
    eight = F.when(cp < 0x10000, _u4(cp)).when(cp <= 0x10FFFF, pair).otherwise(piece)
    return (
        F.when(piece.startswith("\\U"), eight)
        .when(piece.startswith("\\x"), F.concat(F.lit("\\u00"), F.substring(piece, 3, 2)))
        .otherwise(piece)
    )


def as_json_record(text: Column) -> Column:
    """A Python-literal record rewritten so the JSON reader decodes it to the same values."""
    tokens = F.regexp_extract_all(text, F.lit(RECORD_TOKEN), 0)
    fixed = F.transform(
        tokens,
        lambda t: F.when(
            t.startswith("'") | t.startswith('"'),
            F.array_join(F.transform(F.regexp_extract_all(t, F.lit(STRING_PIECE), 0), _json_escape), ""),
        ).otherwise(F.regexp_replace(t, r"\bNone\b", "null")),
    )
    return F.array_join(fixed, "")


def decode_cells(rows: DataFrame, cell: str = "comments", keep=("id",)) -> DataFrame:
    """One row per record of every cell: ``keep`` columns, ``pos`` (0-based), ``ok`` and the six fields.

    A record that cannot be decoded, or a cut-off tail, yields ``ok = false`` with null
    fields; an empty list yields no rows.
    """
    keep = list(keep)
    text = T.StringType()
    cut_off = F.when(has_cut_tail(cell), F.array(F.lit(None).cast(text))).otherwise(F.array().cast(T.ArrayType(text)))
    # The outer form, as for the inner one Spark filters on the size of the list first and so cuts every cell twice.
    texts = rows.select(*keep, F.posexplode_outer(F.concat(split_records(cell), cut_off)).alias("pos", "text")).where("pos IS NOT NULL")
    # Parsed in a step of its own: every field below reads the parsed record instead of parsing it again.
    parsed = texts.withColumn(
        "record", F.from_json(as_json_record(F.col("text")), _JSON_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    )
    ok = F.col("text").isNotNull() & F.col(f"record.{CORRUPT}").isNull()
    # Stored once: rejects, comments and authors all read the decoded records.
    return cut_lineage(parsed.select(*keep, "pos", ok.alias("ok"), *[F.when(ok, F.col(f"record.{f}")).alias(f) for f in RECORD_FIELDS]))


def encode_comments(arr) -> Column:
    """The comment list as one JSON text cell."""
    c = F.col(arr) if isinstance(arr, str) else arr
    return F.to_json(c)
