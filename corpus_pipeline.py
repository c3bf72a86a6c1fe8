"""A corpus cleaned and encoded for training, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, folder)`` and
returns a DataFrame; ``run`` writes every result as Parquet under the
checkpoint folder and hands it to the next stage.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsrank.llm import jobs, mixing, pieces, secrets, simhash, toxicity
from newsrank.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the toxicity chain rejects."""
    chain = jobs.toxicity_chain(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = toxicity.with_toxicity(docs, chain)
    return scored.where(~F.col("is_toxic")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest
    id, then the smallest text hash; documents without an id come last."""
    # Ids may be missing or used for several texts, so rows go by a key of their own.
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("version"))
    marked = docs.withColumn("_row", row)
    groups = simhash.near_duplicates(marked, key="_row")
    kept = groups.where(F.col("_row") == F.col("component_id")).select("_row").distinct()
    # Rows with the same id and text are copies; one of them stays.
    order = Window.partitionBy("_row").orderBy(F.xxhash64(*docs.columns))
    first = marked.join(kept, "_row", "left_semi").withColumn("_place", F.row_number().over(order))
    return first.where("_place = 1").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace each secret in the texts by a mark."""
    clean = docs.withColumn("text", secrets.redacted("text", jobs.secret_model()))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    # Documents without an id are drawn one by one, not all alike.
    drawn = docs.withColumn("_draw_key", F.coalesce("doc_id", F.xxhash64("text")))
    return mixing.repeated(mixing.mix(drawn, key="_draw_key")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as subword pieces."""
    texts = docs.select("doc_id", "source", "lang", "text")
    return pieces.tokenize(texts, jobs.piece_model()).select("doc_id", "source", "lang", "n_pieces", "pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
