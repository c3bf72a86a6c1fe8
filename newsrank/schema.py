"""Schemas of the record table, the raw segment lines and the source catalog."""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 fields of a knowledge-graph record, in file order.  Every field is a
# string except the source collection code.
RECORD_COLUMNS = [
    "GKGRECORDID",
    "DATE",
    "SourceCollectionIdentifier",
    "SourceCommonName",
    "DocumentIdentifier",
    "Counts",
    "V2Counts",
    "Themes",
    "V2Themes",
    "Locations",
    "V2Locations",
    "Persons",
    "V2Persons",
    "Organizations",
    "V2Organizations",
    "V2Tone",
    "Dates",
    "GCAM",
    "SharingImage",
    "RelatedImages",
    "SocialImageEmbeds",
    "SocialVideoEmbeds",
    "Quotations",
    "AllNames",
    "Amounts",
    "TranslationInfo",
    "Extras",
]

RECORD_WIDTH = len(RECORD_COLUMNS)

# Zero-based positions of the two fields the name ranking reads.
DATE_FIELD = RECORD_COLUMNS.index("DATE")
NAMES_FIELD = RECORD_COLUMNS.index("AllNames")

INT_COLUMNS = {"SourceCollectionIdentifier"}

RECORD_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in INT_COLUMNS else T.StringType(), True)
        for c in RECORD_COLUMNS
    ]
)

# Same record, with DATE parsed as a zone-less date-time while reading.
RECORD_SCHEMA_TIMESTAMP = T.StructType(
    [
        T.StructField(f.name, T.TimestampNTZType(), True) if f.name == "DATE" else f
        for f in RECORD_SCHEMA.fields
    ]
)

# One delivered line of a segment file.
SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("segment", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampNTZType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("SourceCommonName", T.StringType(), False),
        T.StructField("country", T.StringType(), True),
        T.StructField("language", T.StringType(), True),
        T.StructField("collection", T.IntegerType(), False),
        T.StructField("listed_since", T.TimestampNTZType(), False),
    ]
)

# Result shapes shared by several jobs.
RANKED_NAMES_DDL = "day string, name string, count bigint, rank int"

# The substring that marks category entries rather than names.
DEFAULT_MARKER = "Category"
DEFAULT_K = 10

# The record schema as a DDL string, for readers and ``from_csv``.
RECORD_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA.fields)
