"""String and array column helpers.

Regular expressions anchor with ``\\z`` (the very end of the input) rather
than ``$``, because Java's ``$`` also matches before a final line terminator
and records may carry a stray carriage return.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_prefix(c: Column | str, width: int = 8) -> Column:
    """The first ``width`` characters of a stamp such as ``yyyyMMddHHmmss``.

    No validation: a shorter value is kept whole and NULL stays NULL.
    """
    return F.substring(_col(c), 1, width)


def strip_numbers(c: Column | str) -> Column:
    """Delete every comma followed by ASCII digits, wherever it stands."""
    return F.regexp_replace(_col(c), ",[0-9]+", "")


def strip_final_number(c: Column | str) -> Column:
    """Remove one final ``,digits`` suffix; a value without one is unchanged."""
    return F.regexp_replace(_col(c), ",[0-9]+\\z", "")


def strip_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return left by a CRLF line end."""
    return F.regexp_replace(_col(c), "\r\\z", "")


def split_keep_empty(c: Column | str, sep: str = ";") -> Column:
    """Split on a literal separator keeping every piece, trailing empty ones
    included: ``'a;'`` gives ``['a', '']`` and ``''`` gives ``['']``."""
    return F.split(_col(c), re.escape(sep), -1)


def split_drop_trailing(c: Column | str, sep: str = ";") -> Column:
    """Split like the JVM's ``String.split``: leading and inner empty pieces
    stay, trailing empty pieces go.  ``''`` gives ``['']`` and a value made
    only of separators gives ``[]``."""
    col = _col(c)
    esc = re.escape(sep)
    trimmed = F.regexp_replace(col, f"(?:{esc})+\\z", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast(T.ArrayType(T.StringType())))
        .otherwise(F.split(trimmed, esc, -1))
    )


def first_field(c: Column | str, sep: str = ",") -> Column:
    """Text before the first separator; the whole value if there is none."""
    return F.substring_index(_col(c), sep, 1)


def is_ascii_digits(c: Column | str) -> Column:
    """True when the whole value is one or more ASCII digits."""
    return _col(c).rlike("\\A[0-9]+\\z")


def _normal_form_py(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


@F.pandas_udf(T.StringType())
def _normal_form_udf(s: pd.Series) -> pd.Series:
    return s.map(_normal_form_py)


def normal_form(c: Column | str) -> Column:
    """Unicode NFC form, outer white space removed, Unicode lower case.

    Spark SQL has no Unicode normalization function, so this one runs as an
    Arrow-batched pandas UDF.  Apply it after aggregating to distinct names so
    that it sees one row per name rather than one per mention.
    """
    return _normal_form_udf(_col(c))


# The UDF above runs on executors; pickling this module by value ships it
# with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
