"""Scalar column expressions for codes, numbers typed as text, labels and tags."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# A plain decimal with a point, optionally signed, with surrounding spaces allowed.
PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# A number as a numeric parser accepts it: a plain decimal with an optional exponent.
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _fold(value) -> str:
    if value is None or (isinstance(value, float) and value != value):
        return ""
    decomposed = unicodedata.normalize("NFKD", str(value))
    return decomposed.encode("ascii", "ignore").decode("ascii").lower()


@pandas_udf(T.StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """NULL gives ''; otherwise decompose accents (NFKD), drop every non-ASCII character, lower-case.

    No trimming: 'Jardinière ' folds to 'jardiniere '.
    """
    return s.map(_fold)


def pad_code(c: Column, n: int) -> Column:
    """Left-pad with zeros to n characters, never truncating a longer code."""
    return F.lpad(c, F.greatest(F.length(c), F.lit(n)), "0")


def last_chars(c: Column, n: int) -> Column:
    return F.substring(c, -n, n) if n else c


def zone_from_commune(code: Column) -> Column:
    """Zone code of a commune code: padded to 5, then its last 2 characters."""
    return F.right(pad_code(code, 5), F.lit(2))


def parse_number(c: Column) -> Column:
    """Parse text as a number (decimal point, optional exponent, spaces allowed); else NULL."""
    return F.when(c.rlike(NUMBER), F.trim(c).try_cast("double"))


def parse_plain_decimal(c: Column) -> Column:
    """A plain decimal with a point gives its value; anything else ('1,5', '', NULL, 'NaN', words) gives NULL."""
    return F.when(c.rlike(PLAIN_DECIMAL), F.trim(c).try_cast("double"))


def parse_plain_decimal_or_zero(c: Column) -> Column:
    return F.coalesce(parse_plain_decimal(c), F.lit(0.0))


def zone_from_number(c: Column) -> Column:
    """Zone code of a numeric commune code typed as text: truncate to an integer, last 2 digits, pad to 2.

    '75311.0' gives '11' and '1' gives '01'; text that is not a number gives NULL.
    """
    num = parse_number(c)
    as_int = F.when(F.abs(num) < 9.2e18, num.cast("long")).cast("string")
    return pad_code(F.right(as_int, F.lit(2)), 2)


def missing_to_null(c: Column) -> Column:
    """NaN and NULL are the same thing: both become NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def fill_zero(c: Column) -> Column:
    return F.coalesce(missing_to_null(c.cast("double")), F.lit(0.0))


def tags_json(tags: Column) -> Column:
    """Key-sorted JSON object of all tags; '{}' when tags are NULL or empty."""
    return F.coalesce(F.to_json(F.map_from_entries(F.array_sort(F.map_entries(tags)))), F.lit("{}"))


def tag(tags: Column, key: str) -> Column:
    """Tag value as stored; NULL when the key or the whole map is absent."""
    return F.try_element_at(tags, F.lit(key))
