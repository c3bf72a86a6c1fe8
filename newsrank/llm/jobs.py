"""The corpus operators over a folder of tables.

``documents`` (``doc_id, text, source``), ``labels`` (``doc_id, quality,
toxic``), ``benchmark`` (``item_id, text``) and ``embeddings`` (``vec_id,
embedding``) are read as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.llm import decontamination, embeddings, licenses, mixing, neighbours, pieces, runs, secrets, sharding, simhash, spelling, substrings, toxicity

PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str, shards: int = 64) -> DataFrame:
    """Every document with the shard that its id belongs to."""
    names = [f"shard-{i:05d}" for i in range(shards)]
    return sharding.place(_table(spark, folder, "documents"), ["doc_id"], names)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def piece_model(path: str | None = None) -> pieces.PieceModel:
    """The model at ``path``, by default the one in the folder that the
    environment variable TOKENIZER_DIR names."""
    return pieces.read_model(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def encode_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Each document as pieces, and whether decoding them gives its text back."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    docs = pieces.tokenize(docs, piece_model(model), back="back")
    same = F.col("back") == F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "n_pieces", "pieces", same.alias("round_trip"))


@lru_cache(maxsize=1)
def secret_model() -> secrets.CharNet:
    """The network trained on made-up labelled findings; the same in every run."""
    return secrets.train(secrets.made_up_findings(6000, seed=1))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: counts by pattern, a digest of the pattern
    findings, and all spans."""
    found = secrets.secret_spans(F.coalesce("text", F.lit("")), secret_model())
    docs = _table(spark, folder, "documents").select("doc_id", found.alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in secrets.KINDS]
    base = F.filter("found", lambda s: s["kind"] != "model")
    digest = F.sha2(_listed(base), 256).alias("base_sha256")
    return docs.select("doc_id", *counts[:3], digest, _listed(F.col("found")).alias("spans"), counts[3])


def deduplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked at a cosine of 0.95 or more."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of each one whose id ``every`` divides."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % every == 0)


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).drop("text")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document after removing passages that occur earlier."""
    cut = substrings.remove_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def hexadecimal(print_: str | Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(print_)), 16, "0")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in four bits or fewer."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", hexadecimal("print").alias("fingerprint"), "component_id")


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityChain:
    """Chain over the two labelled categories: junk, then toxic."""
    return toxicity.train(docs, labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic"), ["junk", "toxic"])


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and verdict for each category and document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.with_toxicity(docs, toxicity_chain(docs, _table(spark, folder, "labels"))).drop("text")


def find_test_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the test items of ``benchmark``."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hits = F.size("hits").cast("bigint")
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How much of each document repeats with a short period: its number of runs, the
    run with the most repetitions, and digests of all runs and of the text without
    the repetitions."""
    found = docs.select("doc_id", runs.periodic_runs("text").alias("found")).select("doc_id", "found.*")
    # The quotients of equal fractions are equal, and those of others differ in texts of less than 90 million words.
    ranked = F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"]))
    top = F.array_max(ranked)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("top.col2")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.col3")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.col3")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The frequent words of the documents with the more frequent forms that they are
    probably misspellings of."""
    return spelling.group_variants(spelling.count_words(docs))
