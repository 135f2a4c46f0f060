"""Column expressions: typing text fields, decoding and encoding wire clicks,
and rendering paths as text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from clickpaths.schema import CLICK_FIELDS, WIRE_CLICK

# White space removed around text fields before they are read.
WHITE_SPACE = " \t\n\r\f\v"

# Spellings of a case flag, compared after trimming and lower-casing.
TRUE_SPELLINGS = ["t", "true", "y", "yes", "1"]
FALSE_SPELLINGS = ["f", "false", "n", "no", "0"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Removes surrounding white space of every kind, not only blanks."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def text_to_int(c: str | Column, type_name: str = "int") -> Column:
    """Reads text as a decimal integer of the given SQL type.

    Surrounding white space, leading zeros and one leading sign are accepted. Null,
    empty, non-numeric or out-of-range text gives null.
    """
    return strip_space(c).try_cast(type_name)


def is_integer_text(c: str | Column, type_name: str = "int") -> Column:
    """True when `text_to_int` gives a value; never null."""
    return text_to_int(c, type_name).isNotNull()


def text_to_flag(c: str | Column) -> Column:
    """Reads a case flag: true, false, or null for anything unrecognised."""
    norm = F.lower(strip_space(_col(c)))
    return F.when(norm.isin(TRUE_SPELLINGS), F.lit(True)).when(
        norm.isin(FALSE_SPELLINGS), F.lit(False)
    )


def quote_fractions(text: Column) -> Column:
    """JSON text with its numbers as strings where any of them has a fraction or an
    exponent: a parser would rewrite 1.50 as 1.5. Numbers within strings stay."""
    number = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?=\s*[,}\]])"
    no_number = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    return F.when(text.rlike("[0-9](?:[.][0-9]|[eE][-+0-9])"), F.regexp_replace(text, no_number + number, '$1"$2"')).otherwise(text)


def decode_click_json(text: str | Column) -> Column:
    """Parses a JSON click into a struct of the five fields as text.

    Strings are kept as they are; numbers and booleans become their JSON text.
    Anything that is not one JSON object (blank, truncated, an array, a bare
    literal) gives a struct whose fields are all null. Other fields are ignored.
    Select it through `inline_outer`, so that Spark does not parse once per field.
    """
    trimmed = quote_fractions(strip_space(text))
    options = {"allowSingleQuotes": "false"}
    # A parser stops after the first complete value. Inside a list, more text after
    # that value is an error or a second element, unless it closes the list. Text
    # that does cannot also close the object of the second reading.
    listed = F.concat(F.lit('{"clicks":['), trimmed, F.lit("]}"))
    clicks = F.from_json(listed, StructType().add("clicks", ArrayType(WIRE_CLICK)), options)["clicks"]
    alone = F.from_json(F.concat(F.lit('{"click":'), trimmed, F.lit("}")), StructType().add("click", WIRE_CLICK), options)["click"]
    is_object = trimmed.startswith("{") & (~trimmed.contains("]") | alone.isNotNull())
    only = F.flatten(F.filter(F.array(clicks), lambda found: F.size(found) == 1))
    no_click = F.struct(*[F.lit(None).cast("string").alias(name) for name in CLICK_FIELDS])
    return F.coalesce(F.when(is_object, F.try_element_at(only, F.lit(1))), no_click)


def encode_click_json(
    epochtime: Column, userid: Column, origin: Column, target: Column, status: Column
) -> Column:
    """Renders typed click fields as the wire JSON object.

    Every value becomes a JSON string: integers in plain decimal, the flag as
    "True" or "False". A null field is left out of the object.
    """
    return F.to_json(
        F.struct(
            epochtime.cast("string").alias("epochtime"),
            userid.cast("string").alias("userid"),
            origin.cast("string").alias("pageid_origin"),
            target.cast("string").alias("pageid_target"),
            flag_text(status).alias("case_status"),
        )
    )


def flag_text(status: str | Column) -> Column:
    """The flag as the simulator writes it: "True" or "False"; null stays null."""
    status = _col(status)
    return F.when(status, F.lit("True")).when(~status, F.lit("False"))


def path_label(path: str | Column) -> Column:
    """A path as text, such as "[28, 35]"; "[]" for the empty path."""
    return _col(path).cast("string")


def epoch_millis_of_ntz(ts: str | Column) -> Column:
    """Milliseconds since the epoch of a timestamp without time zone, read as
    UTC and truncated. It does not depend on the session time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))
    return F.floor(micros.cast("decimal(20,0)") / F.lit(1000)).cast("bigint")


def last_element(arr: str | Column) -> Column:
    """The last element of an array, or null when it is empty."""
    return F.try_element_at(_col(arr), F.lit(-1))


def without_last(arr: str | Column) -> Column:
    """All elements of an array but its last."""
    arr = _col(arr)
    return F.slice(arr, 1, F.greatest(F.size(arr) - 1, F.lit(0)))
