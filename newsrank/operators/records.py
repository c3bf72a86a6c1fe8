"""Record-level operators: parsing raw segment lines into typed records,
choosing deliveries, and merging records by id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.functions.text import strip_trailing_cr
from newsrank.schema import INT_COLUMNS, RECORD_COLUMNS, RECORD_WIDTH


def collection_code(field: Column) -> Column:
    """The source collection code of a raw field: an optional ``-`` and
    digits within the int range, else NULL."""
    return F.when(field.rlike("\\A-?[0-9]+\\z"), field.try_cast("int"))


def split_lines(lines: DataFrame, keep: Sequence[str] = ("segment", "line_no")) -> DataFrame:
    """Clean raw lines (one trailing ``\\r`` removed) and split them on tabs
    with no quote rules: ``keep..., value, fields, n_fields``."""
    clean = lines.select(*[F.col(c) for c in keep], strip_trailing_cr(F.col("value")).alias("value"))
    fields = F.split(F.col("value"), "\t", -1)
    return clean.select(
        *[F.col(c) for c in keep], "value", fields.alias("fields"), F.size(fields).cast("int").alias("n_fields")
    )


def accepted_records(split: DataFrame, keep: Sequence[str] = ("segment", "line_no")) -> DataFrame:
    """Typed records of the lines with exactly 27 fields; ``''`` becomes NULL."""
    ok = split.where((F.col("n_fields") == RECORD_WIDTH) & (F.col("value") != ""))
    cols = []
    for i, name in enumerate(RECORD_COLUMNS):
        raw = F.get(F.col("fields"), i)
        if name in INT_COLUMNS:
            cols.append(collection_code(raw).alias(name))
        else:
            cols.append(F.when(raw != "", raw).alias(name))
    return ok.select(*[F.col(c) for c in keep], *cols)


def rejected_lines(split: DataFrame, keep: Sequence[str] = ("segment", "line_no")) -> DataFrame:
    """Lines that are blank or do not have exactly 27 fields, with a reason."""
    bad = split.where((F.col("value") == "") | (F.col("n_fields") != RECORD_WIDTH))
    reason = F.when(F.col("value") == "", F.lit("blank")).otherwise(F.lit("field_count"))
    return bad.select(*[F.col(c) for c in keep], "value", "n_fields", reason.alias("reason"))


def first_deliveries(segments: DataFrame) -> DataFrame:
    """Lines of each segment's earliest delivery; later identical deliveries
    are dropped.

    The first arrival per segment is a small aggregate (one row per segment
    file) joined back with a semi-join, which Spark broadcasts while it is
    small.  The lines then keep the order they were read in, which is
    clustered by time, so a day-partitioned write gets few files per task.
    """
    firsts = segments.groupBy("segment").agg(F.min("arrived_at").alias("arrived_at"))
    return segments.join(firsts, ["segment", "arrived_at"], "left_semi")


def latest_per_id(records: DataFrame, order: Sequence[str], id_col: str = "GKGRECORDID") -> DataFrame:
    """One record per id: the greatest by ``order`` (compared left to right).

    Implemented as a max over a struct, which aggregates partially before
    the shuffle, so a hot id does not land in one task as many rows.
    """
    payload = [c for c in records.columns if c != id_col]
    key = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in payload])
    best = records.groupBy(id_col).agg(F.max(key).alias("_best"))
    return best.select(id_col, *[F.col(f"_best._v_{c}").alias(c) for c in payload])


def upsert_by_id(base: DataFrame, updates: DataFrame, id_col: str = "GKGRECORDID") -> DataFrame:
    """Rows of ``base`` whose id is not updated (with their repeats), plus one
    row per updated id; a missing id counts as an id.  Applying the same updates again gives the same table."""
    cols = list(base.columns)
    updated = updates.select(F.col(id_col).alias("_updated"))
    kept = base.join(updated, F.col(id_col).eqNullSafe(F.col("_updated")), "left_anti")
    return kept.select(*cols).unionByName(updates.select(*cols))


def dedupe_records(records: DataFrame) -> DataFrame:
    """Distinct rows over all columns (NULL equals NULL).

    Equal rows share their id, so only rows with a repeated id are compared.
    """
    id_col = "GKGRECORDID"
    repeated = records.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    same = F.col(id_col).eqNullSafe(F.col("_repeated"))
    ids = repeated.select(F.col(id_col).alias("_repeated"))
    return records.join(ids, same, "left_anti").unionByName(records.join(ids, same, "left_semi").dropDuplicates())
