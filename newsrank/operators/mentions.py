"""Turning packed ``AllNames`` lists into one row per mention.

A record's ``AllNames`` field packs entries as ``name,offset;name,offset``.
Four extraction modes read it, and they differ on empty entries, commas
inside names, numeric names and how the category marker is tested:

``strip``
    Delete every ``,digits`` run, split on ``;`` keeping every piece (trailing
    empty ones too), drop pieces containing the marker.  The default.
``head``
    Split on ``;`` dropping trailing empty pieces, drop entries containing the
    marker, keep the text before each entry's first comma.
``tokens``
    As ``head`` up to the marker test, then every comma token of an entry
    (trailing empty tokens dropped) is a name unless it is all ASCII digits.
    Its day is the ISO ``yyyy-MM-dd`` of the parsed ``DATE``.
``strict``
    As ``head`` but the marker is tested on the extracted name and empty names
    are dropped.  Used on raw lines that split into exactly 27 fields.

Every function keeps the input rows' multiplicity (a repeated record counts
again, a name listed twice in one record counts twice), projects the day
before exploding so each record's day is computed once, and stays inside
built-in expressions so the whole chain is code-generated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsrank.functions.dates import day_format, parse_stamp
from newsrank.functions.text import (
    day_prefix,
    first_field,
    is_ascii_digits,
    split_drop_trailing,
    split_keep_empty,
    strip_numbers,
)
from newsrank.schema import DATE_FIELD, DEFAULT_MARKER, NAMES_FIELD, RECORD_WIDTH

MODES = ("strip", "head", "tokens", "strict")


def iso_day(date: Column | str = "DATE") -> Column:
    """``yyyy-MM-dd`` of DATE, parsing a string stamp first if needed."""
    col = F.col(date) if isinstance(date, str) else date
    return day_format(col)


def _default_day(df: DataFrame, mode: str, date_col: str) -> Column:
    if mode == "tokens":
        if isinstance(df.schema[date_col].dataType, (T.TimestampNTZType, T.TimestampType)):
            return day_format(F.col(date_col))
        return day_format(parse_stamp(F.col(date_col)))
    return day_prefix(F.col(date_col))


def name_entries(
    df: DataFrame,
    mode: str = "strip",
    day: Column | None = None,
    keep: Sequence[str] = (),
    date_col: str = "DATE",
    names_col: str = "AllNames",
) -> DataFrame:
    """Project ``day`` and the split entry array of every record with names.

    Records whose names field is NULL give nothing.  The result has the
    ``keep`` columns, ``day`` and ``entries``.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    day_expr = day if day is not None else _default_day(df, mode, date_col)
    names = F.col(names_col)
    if mode == "strip":
        entries = split_keep_empty(strip_numbers(names), ";")
    else:
        entries = split_drop_trailing(names, ";")
    return df.where(names.isNotNull()).select(
        *[F.col(c) for c in keep], day_expr.alias("day"), entries.alias("entries")
    )


def mentions(
    df: DataFrame,
    mode: str = "strip",
    marker: str = DEFAULT_MARKER,
    day: Column | None = None,
    keep: Sequence[str] = (),
    date_col: str = "DATE",
    names_col: str = "AllNames",
) -> DataFrame:
    """One row per mention: the ``keep`` columns, ``day`` and ``name``.

    ``day`` overrides the mode's day key (for example an hour or month
    prefix).  Names are exact strings: no trimming, case folding or Unicode
    normalization, and ``''`` is a name in every mode but ``strict``.
    """
    entries = name_entries(df, mode, day, keep, date_col, names_col)
    cols = [F.col(c) for c in keep] + [F.col("day")]
    exploded = entries.select(*cols, F.explode("entries").alias("entry"))
    if mode == "strip":
        return exploded.where(~F.col("entry").contains(marker)).select(*cols, F.col("entry").alias("name"))
    if mode == "head":
        return exploded.where(~F.col("entry").contains(marker)).select(
            *cols, first_field("entry").alias("name")
        )
    if mode == "tokens":
        tokens = exploded.where(~F.col("entry").contains(marker)).select(
            *cols, F.explode(split_drop_trailing("entry", ",")).alias("name")
        )
        return tokens.where(~is_ascii_digits("name"))
    named = exploded.select(*cols, first_field("entry").alias("name"))
    return named.where((F.col("name") != "") & ~F.col("name").contains(marker))


def split_fields(lines: DataFrame, value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Split raw lines on tabs with no quote rules, keeping every piece."""
    return lines.select(*[F.col(c) for c in keep], F.split(F.col(value_col), "\t", -1).alias("fields"))


def strict_records(lines: DataFrame, value_col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """``DATE`` and ``AllNames`` of raw lines that have exactly 27 tab fields.

    Quotes stay part of the text.  Fields are read by position with
    ``get``, which yields NULL instead of failing under ANSI mode.
    """
    fields = split_fields(lines, value_col, keep)
    return fields.where(F.size("fields") == RECORD_WIDTH).select(
        *[F.col(c) for c in keep],
        F.get("fields", DATE_FIELD).alias("DATE"),
        F.get("fields", NAMES_FIELD).alias("AllNames"),
    )


def strict_line_mentions(
    lines: DataFrame, marker: str = DEFAULT_MARKER, value_col: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """Mentions of raw lines in ``strict`` mode: 27-field lines only."""
    return mentions(strict_records(lines, value_col, keep), "strict", marker, keep=keep)


def distinct_row_names(df: DataFrame, row_id: str, marker: str = DEFAULT_MARKER, keep: Sequence[str] = ()) -> DataFrame:
    """Per record, the array of its distinct non-empty strip names, sorted.

    Used by co-mention jobs; the array stays inside the row so no shuffle is
    needed to gather a record's names.
    """
    entries = name_entries(df, "strip", keep=[row_id, *keep])
    names = F.sort_array(
        F.array_distinct(
            F.filter("entries", lambda e: (e != F.lit("")) & ~e.contains(marker))
        )
    )
    return entries.select(F.col(row_id), *[F.col(c) for c in keep], F.col("day"), names.alias("names"))


def mode_names(names_col: str = "AllNames", mode: str = "strip", marker: str = DEFAULT_MARKER) -> Column:
    """The array of names one record yields in ``mode``, as one expression.

    Lets several modes be computed from a single scan of the records (see
    ``all_mode_mentions``).  NULL when the names field is NULL.
    """
    names = F.col(names_col)
    if mode == "strip":
        return F.filter(split_keep_empty(strip_numbers(names), ";"), lambda e: ~e.contains(marker))
    entries = split_drop_trailing(names, ";")
    if mode == "head":
        return F.transform(F.filter(entries, lambda e: ~e.contains(marker)), lambda e: first_field(e))
    if mode == "tokens":
        tokens = F.flatten(
            F.transform(F.filter(entries, lambda e: ~e.contains(marker)), lambda e: split_drop_trailing(e, ","))
        )
        return F.filter(tokens, lambda t: ~is_ascii_digits(t))
    if mode == "strict":
        return F.filter(
            F.transform(entries, lambda e: first_field(e)),
            lambda n: (n != F.lit("")) & ~n.contains(marker),
        )
    raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")


def all_mode_mentions(
    records: DataFrame,
    marker: str = DEFAULT_MARKER,
    iso_tokens_day: bool = True,
    date_col: str = "DATE",
    names_col: str = "AllNames",
) -> DataFrame:
    """Mentions of every mode from one scan: ``mode, day, name``.

    Each mode uses the first eight characters of DATE as its day, except
    ``tokens`` which uses the ISO day of the parsed stamp when
    ``iso_tokens_day`` is set.
    """
    day8 = day_prefix(F.col(date_col))
    tokens_day = day_format(parse_stamp(F.col(date_col))) if iso_tokens_day else day8
    per_mode = F.array(
        *[
            F.struct(
                F.lit(m).alias("mode"),
                (tokens_day if m == "tokens" else day8).alias("day"),
                mode_names(names_col, m, marker).alias("names"),
            )
            for m in MODES
        ]
    )
    rows = records.where(F.col(names_col).isNotNull()).select(F.inline(per_mode))
    return rows.select("mode", "day", F.explode("names").alias("name"))
