"""Encode texts to subword pieces and decode them, with a SentencePiece model.

A model file lists pieces with scores.  Of all ways to cut a text into pieces,
encoding takes the one with the highest sum of log scores (Viterbi); the pieces
that start at a character are found by walking a double-array trie.  Characters
without a piece fall back to one piece per byte.  Spaces are written as a marker
character inside pieces, which decoding turns back.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
MERGES = 2  # the model type whose scores are merge ranks
UNKNOWN_PENALTY = 10.0
TEXT_AT_ONCE = 1 << 21


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(kind) or number()
        yield tag >> 3, data[at : at + size]
        at += size


class DoubleArray:
    """Trie over byte strings in two arrays: the child of state ``s`` for byte
    ``b`` is ``base[s] + b`` if ``check`` names ``s`` there."""

    def __init__(self, keys: Sequence[bytes], values: Sequence[int]):
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for key, value in zip(keys, values, strict=True):
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = value
        size = 2 * len(children) + 8192
        base, check, value = [0] * size, [-1] * size, [-1] * size
        # Lone children fill the first gap; branches are placed near the end of what is used.
        free, top, near = 257, 257, 2048
        todo = [(0, 0)]
        check[0] = 0
        for node, state in todo:
            value[state] = ends.get(node, -1)
            below = sorted(children[node])
            if not below:
                continue
            while check[free] >= 0:
                free += 1
            offset = (free if len(below) == 1 else max(free, top - near)) - below[0]
            while any(check[offset + b] >= 0 for b in below):
                offset += 1
            if offset + 512 >= len(check):
                for array, fill in ((base, 0), (check, -1), (value, -1)):
                    array.extend([fill] * size)
            base[state] = offset
            for b in below:
                check[offset + b] = state
                todo.append((children[node][b], offset + b))
            top = max(top, offset + below[-1])
        self.base, self.check, self.value = (np.array(a, "int32") for a in (base, check, value))

    def matches(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
        """``start, end, value`` of every key that stands in ``data`` at one of
        the ``starts`` and ends by its stop; all starts walk down together."""
        state, found = np.zeros(len(starts), "int32"), []
        at = starts
        while len(at):
            child = self.base[state] + data[at]
            go = self.check[child] == state
            starts, stops, at, state = starts[go], stops[go], at[go] + 1, child[go]
            value = self.value[state]
            hit = value >= 0
            found.append((starts[hit], at[hit], value[hit]))
            more = at < stops
            starts, stops, at, state = starts[more], stops[more], at[more], state[more]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


@dataclass
class PieceModel:
    """Pieces with log scores, and how texts are prepared for them."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    dummy_prefix: bool = True
    trim_spaces: bool = False

    CHARS_AT_ONCE = 1 << 16

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        """Read a SentencePiece model file.

        Models built by merging pairs hold ranks instead of log scores; the
        piece of rank r then gets the log of its share under Zipf's law.
        """
        pieces, scores, kinds = [], [], []
        model_type, prefix, trim = 1, True, True
        for field, value in _fields(data):
            if field == 1:
                own = dict(_fields(value))
                pieces.append(own.get(1, b"").decode())
                scores.append(struct.unpack("<f", own[2])[0] if 2 in own else 0.0)
                kinds.append(own.get(3, NORMAL))
            elif field == 2:
                model_type = dict(_fields(value)).get(3, 1)
            elif field == 3:
                own = dict(_fields(value))
                prefix, trim = bool(own.get(3, 1)), bool(own.get(4, 1))
        if model_type == MERGES:
            ranked = sorted((i for i, k in enumerate(kinds) if k == NORMAL), key=lambda i: -scores[i])
            total = np.log(len(ranked)) + 0.5772
            for rank, i in enumerate(ranked, 1):
                scores[i] = float(-np.log(rank * total))
        return cls(pieces, scores, kinds, prefix, trim)

    @cached_property
    def trie(self) -> DoubleArray:
        used = [i for i, k in enumerate(self.kinds) if k in (NORMAL, USER_DEFINED)]
        return DoubleArray([self.pieces[i].encode() for i in used], used)

    @cached_property
    def bytes_at(self) -> np.ndarray:
        """Identifier of each byte's piece; of the unknown piece without them."""
        own = {int(p[1:-1], 16): i for i, (p, k) in enumerate(zip(self.pieces, self.kinds, strict=True)) if k == BYTE}
        return np.array([own.get(b, self.unknown) for b in range(256)], "int32")

    @cached_property
    def unknown(self) -> int:
        return self.kinds.index(UNKNOWN)

    @cached_property
    def unknown_score(self) -> float:
        return min(s for s, k in zip(self.scores, self.kinds, strict=True) if k == NORMAL) - UNKNOWN_PENALTY

    @cached_property
    def cut(self) -> re.Pattern:
        """Stretches that no piece reaches across.  Pieces hold the marker only
        at their start, so a text can be cut before every run of markers; if one
        does not, the text stays whole."""
        inner = any(MARK in p.lstrip(MARK) for p, k in zip(self.pieces, self.kinds, strict=True) if k == NORMAL)
        return re.compile("(?s).+" if inner else f"{MARK}+[^{MARK}]*|[^{MARK}]+")

    def best_paths(self, stretches: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Identifiers of the pieces with the highest total score for each
        stretch, one after the other, and how many each has.

        All stretches advance together: step k settles the best way to reach
        whatever lies one piece beyond their k-th byte.
        """
        texts = [s.encode("utf-8", "replace") for s in stretches]
        data = np.frombuffer(b"".join(texts), "u1")
        size = np.fromiter(map(len, texts), "int64", len(texts))
        stop = np.cumsum(size)
        origin = np.repeat(stop - size, size)
        chars = np.nonzero(data & 0xC0 != 0x80)[0]
        char_end = np.append(chars[1:], len(data))
        start, end, piece = self.trie.matches(data, chars, np.repeat(stop, size)[chars])
        score = np.array(self.scores)[piece]

        following = np.zeros(len(data) + 1, "int64")
        following[chars] = char_end
        covered = np.zeros(len(data) + 1, bool)
        covered[start[following[start] == end]] = True
        bare = ~covered[chars]
        start, end = np.append(start, chars[bare]), np.append(end, char_end[bare])
        piece = np.append(piece, np.full(bare.sum(), -1, "int32"))
        score = np.append(score, np.full(bare.sum(), self.unknown_score))

        # Places are counted with one extra for each stretch, so that the end of
        # one and the start of the next stay apart.
        number = np.repeat(np.arange(len(texts)), size)[start]
        step = start - origin[start]
        by = np.argsort(step, kind="stable")
        start, end, piece, score, number = start[by], end[by], piece[by], score[by], number[by]
        source, target = start + number, end + number
        best = np.full(len(data) + len(texts), -np.inf)
        best[stop - size + np.arange(len(texts))] = 0
        back = np.full(len(best), -1)
        cuts = np.append(np.nonzero(np.diff(step[by], prepend=-1))[0], len(by))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            reached = best[source[a:b]] + score[a:b]
            better = np.nonzero(reached > best[target[a:b]])[0]
            best[target[a:b][better]] = reached[better]
            back[target[a:b][better]] = better + a

        at, used = stop + np.arange(len(texts)), []
        while len(at):
            edge = back[at]
            edge = edge[edge >= 0]
            used.append(edge)
            at = source[edge]
        edge = np.sort(np.concatenate(used)) if used else np.zeros(0, "int64")
        edge = edge[np.argsort(source[edge], kind="stable")]
        width = np.where(piece[edge] < 0, end[edge] - start[edge], 1)
        first = np.cumsum(width) - width
        ids = np.repeat(piece[edge], width)
        byte = data[np.repeat(start[edge], width) + np.arange(len(ids)) - np.repeat(first, width)]
        return np.where(ids < 0, self.bytes_at[byte], ids), np.bincount(number[edge], width, len(texts)).astype("int64")

    def prepared(self, text: str | None) -> str:
        if self.trim_spaces and text:
            text = re.sub(" +", " ", text).strip(" ")
        return (MARK if self.dummy_prefix else "") + text.replace(" ", MARK) if text else ""

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Piece identifiers of each text.  A stretch that occurs several times
        is worked out once."""
        places: dict[str, int] = {}
        order = []
        for text in texts:
            own = [places.setdefault(s, len(places)) for s in self.cut.findall(self.prepared(text))]
            order.append(np.array(own, "int64"))
        ids, counts, part, held = [np.zeros(0, "int32")], [np.zeros(0, "int64")], [], 0
        for stretch in places:
            part.append(stretch)
            held += len(stretch)
            if held > self.CHARS_AT_ONCE:
                for out, new in zip((ids, counts), self.best_paths(part), strict=True):
                    out.append(new)
                part, held = [], 0
        if part:
            for out, new in zip((ids, counts), self.best_paths(part), strict=True):
                out.append(new)
        ids, counts = np.concatenate(ids), np.concatenate(counts)
        first = np.cumsum(counts) - counts
        out = []
        for own in order:
            width = counts[own]
            shift = np.repeat(first[own] - (np.cumsum(width) - width), width)
            out.append(ids[shift + np.arange(len(shift))])
        return out

    @cached_property
    def written(self) -> list[bytes]:
        """What each piece stands for in a text."""
        special = {UNKNOWN: b" \xe2\x81\x87 ", CONTROL: b""}
        return [
            bytes([int(p[1:-1], 16)]) if k == BYTE else special.get(k, p.replace(MARK, " ").encode())
            for p, k in zip(self.pieces, self.kinds, strict=True)
        ]

    def decode(self, ids: Sequence[int]) -> str:
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.dummy_prefix else text


def read_model(path: str) -> PieceModel:
    with open(path, "rb") as file:
        return PieceModel.parse(file.read())


def decoded(ids: str | Column, model: PieceModel) -> Column:
    """The text that piece identifiers stand for; NULL for NULL.

    It equals the encoded text, except that the marker character comes back as
    a space, and that models which trim spaces do so.
    """

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else model.decode(r.tolist()) for r in rows], dtype=object)

    return decode(ids)


def _parts(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``TEXT_AT_ONCE`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype="int64") // TEXT_AT_ONCE
    cuts = [0, *(np.nonzero(np.diff(part))[0] + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(a, b - a)


def tokenize(docs: DataFrame, model: PieceModel, text: str = "text", back: str | None = None) -> DataFrame:
    """``docs`` with the columns ``pieces`` and ``n_pieces`` added (replacing
    such columns); no pieces for NULL and empty texts.

    ``back`` names a further column for the text decoded from the pieces.  The
    rows go through Python in small slices, as the pieces of a whole batch of
    long texts take several times the memory of the texts.
    """
    new = {"pieces": ArrayType(IntegerType()), "n_pieces": LongType()} | ({back: StringType()} if back else {})
    kept = docs.drop(*new).schema
    names = kept.names
    schema = StructType([*kept.fields, *(StructField(n, t) for n, t in new.items())])
    model.trie  # built once here, and sent to the tasks with the model

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch, text):
                ids = model.encode(part[text].to_pylist())
                counts = np.fromiter(map(len, ids), "int64", len(ids))
                ends = np.cumsum(np.append(0, counts)).astype("int32")
                columns = [pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, "int32"), *ids])), pa.array(counts)]
                if back:
                    columns.append(pa.array([model.decode(i.tolist()) for i in ids], "string"))
                yield pa.RecordBatch.from_arrays([part[c] for c in names] + columns, names=schema.names)

    return docs.mapInArrow(encode, schema)
