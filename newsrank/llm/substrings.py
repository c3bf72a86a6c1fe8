"""Remove word sequences that also occur earlier in the corpus.

A window of ``WINDOW`` consecutive words is a repeat if the same words also
start earlier: in a document with a smaller key, or earlier in the same one.
Every word that a repeat covers is removed; each first occurrence stays.

Repeats are found with suffix trees that are split by prefix.  The suffixes are
dealt to groups by a short word sequence that they have near their start (the
one with the smallest hash in the window), so equal windows always share a
group, and neighbouring suffixes mostly go together and can be sent as one
stretch of text.  Where a sequence would draw more windows than a task should
hold, its windows are dealt by a longer sequence instead, and at last by all their
words; a first pass over the texts finds these common sequences from a sample of
the windows.  Each task grows the tree of its group from the root: the
suffixes are split by their next words, branches with a single suffix are
dropped at once, and the nodes that reach the depth of a whole window are the
repeats.

Copies of a stretch within one batch of documents are settled before anything is
shuffled, so a passage that a large part of the corpus shares costs each task
about one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.llm.text import coded_words, words

WINDOW = 20
SEED_WORDS = (3, 8, WINDOW)
SEED_LIMIT = 1 << 20
SAMPLED = 256
STEP = 4
BATCH_BYTES = 8 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit code for the ``width`` words from each position on (fewer
    positions than words by ``width - 1``)."""
    n = max(0, len(codes) - width + 1)
    out = np.zeros(n, "u8")
    for k in range(width):
        out = (out ^ codes[k : k + n]) * MIX
        out ^= out >> np.uint64(29)
    return out


def smallest(codes: np.ndarray, words: int) -> np.ndarray:
    """For each window, the smallest code of its sequences of ``words`` words."""
    low, width = mixed(codes, words), 1
    want = WINDOW - words + 1
    while width < want:
        step = min(width, want - width)
        low = np.minimum(low[: len(low) - step], low[step:])
        width += step
    return low


def seeds(codes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each window, the smallest code of its short word sequences, or of longer
    ones where that is among the sorted codes ``common``."""
    low = smallest(codes, SEED_WORDS[0])
    for words in SEED_WORDS[1:]:
        if not len(common):
            break
        at = np.minimum(np.searchsorted(common, low), len(common) - 1)
        crowded = np.nonzero(common[at] == low)[0]
        if len(crowded):
            low[crowded] = smallest(codes, words)[crowded]
    return low


def sample_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Seeds of every ``SAMPLED``-th window, and how many of these have them."""
    for rows in _parts(batches):
        codes = coded_words(b" ".join(t.encode("utf-8", "replace") for t in rows["text"]))[2]
        for words in SEED_WORDS[:-1]:
            seed, windows = np.unique(smallest(codes, words)[::SAMPLED], return_counts=True)
            yield pd.DataFrame({"seed": seed.view("int64"), "windows": windows})


def common_seeds(texts: DataFrame, limit: int) -> np.ndarray:
    """Sorted codes of the sequences that draw more than about ``limit`` windows.
    There are at most two for every ``limit`` windows of the corpus."""
    counts = texts.mapInPandas(sample_seeds, "seed bigint, windows bigint").groupBy("seed").agg(F.sum("windows").alias("windows"))
    found = counts.where(F.col("windows") * SAMPLED > limit).select("seed").toPandas()
    return np.sort(found["seed"].to_numpy("int64").view("u8"))


def stretches(codes: np.ndarray, ends: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``first, windows, seed`` of each run of neighbouring windows with the
    same seed inside one document; ``ends`` are the documents' ends in ``codes``."""
    low = seeds(codes, common)
    if not len(low):
        return np.zeros(0, "int64"), np.zeros(0, "int64"), low
    inside = np.zeros(len(low) + 1, bool)
    starts = np.concatenate([[0], ends[:-1]])
    fits = ends - starts >= WINDOW
    change = np.zeros(len(low) + 1, "int64")
    np.add.at(change, starts[fits], 1)
    np.add.at(change, ends[fits] - WINDOW + 1, -1)
    inside[:-1] = np.cumsum(change[:-1]) > 0
    new = np.ones(len(low), bool)
    new[1:] = low[1:] != low[:-1]
    new[starts[fits]] = True
    first = np.nonzero(new & inside[:-1])[0]
    last_inside = np.nonzero(inside[:-1] & ~inside[1:])[0] + 1
    stop = np.minimum(np.append(first[1:], len(low)), last_inside[np.searchsorted(last_inside, first, "right")])
    return first, stop - first, low[first]


def repeated_windows(codes: np.ndarray, suffixes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which ``suffixes`` (positions in ``codes``) start with ``WINDOW`` words
    that a suffix of smaller ``order`` starts with too.

    One level of the tree is grown at a time, ``STEP`` words deep.
    """
    key = mixed(codes, STEP)
    node = np.zeros(len(suffixes), "int64")
    alive = np.arange(len(suffixes))
    for depth in range(0, WINDOW, STEP):
        label = key[suffixes[alive] + depth]
        by = np.argsort(label, kind="stable") if depth == 0 else np.lexsort((label, node))
        alive, label, node = alive[by], label[by], node[by]
        new = np.ones(len(alive) + 1, bool)
        new[1:-1] = (label[1:] != label[:-1]) | (node[1:] != node[:-1])
        branching = ~(new[:-1] & new[1:])
        node = np.cumsum(new[:-1])[branching]
        alive = alive[branching]
        if not len(alive):
            break
    out = np.zeros(len(suffixes), bool)
    if len(alive):
        heads = np.nonzero(np.concatenate([[True], node[1:] != node[:-1]]))[0]
        earliest = np.repeat(np.minimum.reduceat(order[alive], heads), np.diff(np.append(heads, len(alive))))
        out[alive] = order[alive] > earliest
    return out


SENT = "bucket int, doc bigint, version bigint, at int, windows int, runs binary, texts binary"
FOUND = "doc bigint, version bigint, at int, windows int"


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of about ``BATCH_BYTES`` of text, in document order."""
    for batch in batches:
        batch = batch[batch["text"].notna()].drop_duplicates(["doc", "version"]).sort_values(["doc", "version"])
        part = np.cumsum(batch["text"].str.len().to_numpy(dtype="int64")) // BATCH_BYTES
        for _, rows in batch.groupby(part):
            yield rows


def send(buckets: int, common: np.ndarray):
    """Deal each document's stretches to ``buckets`` groups; the sequences in
    ``common`` do not decide."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=3)
        for rows in _parts(batches):
            texts = [t.encode("utf-8", "replace") for t in rows["text"]]
            joined = b" ".join(texts)
            starts, stops, codes = coded_words(joined)
            ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
            sizes = np.diff(ends, prepend=0)
            first, windows, seed = stretches(codes, ends, common)
            if not len(first):
                continue
            spans = zip(starts[first].tolist(), stops[first + windows + WINDOW - 2].tolist(), strict=True)
            text = [joined[a:b] for a, b in spans]
            owner = np.searchsorted(ends, first, "right")
            doc, version = rows["doc"].to_numpy()[owner], rows["version"].to_numpy()[owner]
            start = first - (ends - sizes)[owner]
            known: dict[bytes, int] = {}
            new = np.fromiter((known.setdefault(t, i) == i for i, t in enumerate(text)), bool, len(text))
            old = ~new
            yield pd.DataFrame(
                {"bucket": np.arange(old.sum()) % buckets, "doc": doc[old], "version": version[old], "at": start[old], "windows": windows[old], "runs": None, "texts": None}
            )
            bucket = (seed % np.uint64(buckets)).astype("int64")
            order = np.nonzero(new)[0]
            order = order[np.lexsort((seed[order], bucket[order]))]
            cuts = np.nonzero(np.diff(bucket[order]))[0] + 1
            runs = np.stack([doc, version, start, windows], axis=1).astype("int64")
            groups = np.split(order, cuts)
            yield pd.DataFrame(
                {
                    "bucket": [bucket[g[0]] for g in groups],
                    "doc": 0,
                    "version": 0,
                    "at": 0,
                    "windows": 0,
                    "runs": [pack.compress(runs[g].T.tobytes()) for g in groups],
                    "texts": [pack.compress(b" ".join([text[i] for i in g])) for g in groups],
                }
            )

    return deal


def _repeats_of_group(runs: np.ndarray, codes: np.ndarray) -> pd.DataFrame:
    doc, version, start, windows = runs
    by = np.lexsort((version, doc))
    new = np.concatenate([[0], (np.diff(doc[by]) != 0) | (np.diff(version[by]) != 0)])
    rank = np.empty(len(doc), "int64")
    rank[by] = np.cumsum(new)
    base = np.concatenate([[0], np.cumsum(windows + WINDOW - 1)[:-1]])
    run = np.repeat(np.arange(len(doc)), windows)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    order = (rank[run] << 32) + start[run] + offset
    found = repeated_windows(codes, base[run] + offset, order)
    run, offset = run[found], offset[found]
    head = np.concatenate([[True], (np.diff(run) != 0) | (np.diff(offset) != 1)])[: len(run)]
    heads = np.nonzero(head)[0]
    return pd.DataFrame(
        {"doc": doc[run[heads]], "version": version[run[heads]], "at": start[run[heads]] + offset[heads], "windows": np.diff(np.append(heads, len(run)))}
    )


def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Grow the tree of each group; rows come sorted by bucket."""
    unpack = zstandard.ZstdDecompressor()
    bucket, runs, codes = None, [], []
    for batch in batches:
        settled = batch["runs"].isna()
        if settled.any():
            yield batch.loc[settled, ["doc", "version", "at", "windows"]]
        for own, sent, text in batch.loc[~settled, ["bucket", "runs", "texts"]].itertuples(index=False):
            if own != bucket and runs:
                yield _repeats_of_group(np.concatenate(runs, axis=1), np.concatenate(codes))
                runs, codes = [], []
            bucket = own
            runs.append(np.frombuffer(unpack.decompress(sent), "int64").reshape(4, -1))
            codes.append(coded_words(unpack.decompress(text))[2])
    if runs:
        yield _repeats_of_group(np.concatenate(runs, axis=1), np.concatenate(codes))


def keep_words(text: str | None, repeats: list | None) -> tuple[int, int, str]:
    """Number of words, number removed, and the kept words joined by spaces."""
    parts = words(text)
    if repeats is None or not len(repeats):
        return len(parts), 0, b" ".join(parts).decode()
    change = np.zeros(len(parts) + 1, "int64")
    for r in repeats:
        change[r["at"]] += 1
        change[r["at"] + r["windows"] + WINDOW - 1] -= 1
    kept = np.nonzero(np.cumsum(change[:-1]) == 0)[0]
    return len(parts), len(parts) - len(kept), b" ".join([parts[i] for i in kept.tolist()]).decode()


def kept_text(text: str | Column, repeats: str | Column) -> Column:
    @F.pandas_udf("n_words bigint, n_removed bigint, kept string")
    def cut(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([keep_words(t, m) for t, m in zip(texts, marks, strict=True)], columns=["n_words", "n_removed", "kept"])

    return cut(text, repeats)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", groups_per_partition: int = 4, seed_limit: int = SEED_LIMIT) -> DataFrame:
    """``key, n_words, n_removed, kept`` per document.

    NULL and empty texts have no words.  Rows with the same key and text are one
    document and stay alike; of rows with the same key and other texts, the one
    with the smaller text hash counts as earlier.  Rows with a NULL key come last.
    The shuffle partitions set how many groups there are and so the memory a task
    needs; ``seed_limit`` is about how many windows one word sequence may bring to
    a group.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(key).cast("bigint"), F.lit(2**63 - 1)).alias("doc"),
        F.xxhash64(text).alias("version"),
        F.col(text).alias("text"),
    )
    texts = own.select("doc", "version", "text")
    sent = texts.mapInPandas(send(groups_per_partition * partitions, common_seeds(texts, seed_limit)), SENT)
    found = sent.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInPandas(find, FOUND)
    repeats = found.groupBy("doc", "version").agg(F.collect_list(F.struct("at", "windows")).alias("repeats"))
    cut = own.join(repeats, ["doc", "version"], "left").select("key", kept_text("text", "repeats").alias("cut"))
    return cut.select(F.col("key").alias(key), "cut.*")
