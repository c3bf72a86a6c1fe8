"""Find credentials in texts: fixed patterns plus a character network.

Three patterns give the base findings: assignments to a password-like name,
access keys and long hexadecimal strings.  Every other long token is a
candidate, and so is what a base finding leaves of one.  A small convolutional network
reads the characters of each candidate and its surroundings and gives the probability
of a secret; the candidates above a threshold are added.  The threshold is the highest
that still finds a stated share of the held-out secrets, counting those that never
became candidates as missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "model")

# Assignments, access keys and hexadecimal strings, with their least lengths.
ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_LENGTH = 8

LEAST = 16
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]{%d,}" % LEAST)
JOINTS = "+/_=.-"

BEFORE, INSIDE, AFTER = 24, 40, 8
WIDTH = BEFORE + INSIDE + AFTER

Span = tuple[int, int, int]


def base_spans(text: str) -> list[Span]:
    """``(start, kind index, end)`` of the pattern findings, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_LENGTH]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, taken: Sequence[Span]) -> list[tuple[int, int]]:
    """Long tokens, and the long rests of those that the sorted spans ``taken``
    cover in part."""
    out, spans, k = [], [], 0
    for start, _, end in taken:
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    for token in CANDIDATE.finditer(text):
        at, stop = token.span()
        while k < len(spans) and spans[k][1] <= at:
            k += 1
        cut = k
        while cut < len(spans) and spans[cut][0] < stop:
            out.append(_trimmed(text, at, spans[cut][0], at != token.start(), True))
            at = spans[cut][1]
            cut += 1
        out.append(_trimmed(text, at, stop, at != token.start(), False))
    return [(a, b) for a, b in out if b - a >= LEAST]


def _trimmed(text: str, start: int, end: int, cut_before: bool, cut_after: bool) -> tuple[int, int]:
    """A stretch of a token without what joined it to a finding before or after it."""
    while cut_before and start < end and text[start] in JOINTS:
        start += 1
    while cut_after and start < end and text[end - 1] in JOINTS:
        end -= 1
    return start, end


def windows(text: str, start: int, end: int) -> list[str]:
    """The character windows that cover a token: ``INSIDE`` characters of it
    each, with what stands before and after."""
    out = []
    for at in range(start, end, INSIDE):
        stop = min(at + INSIDE, end)
        out.append(
            text[max(0, at - BEFORE) : at].rjust(BEFORE, "\0")
            + text[at:stop].ljust(INSIDE, "\1")
            + text[stop : stop + AFTER].ljust(AFTER, "\0")
        )
    return out


def encode(views: Iterable[str]) -> np.ndarray:
    """Character codes 0 to 127; anything beyond ASCII is 127."""
    codes = np.frombuffer("".join(views).encode("utf-32-le", "replace"), "<u4").reshape(-1, WIDTH)
    return np.minimum(codes, 127).astype("int64")


@dataclass
class CharNet:
    """Embedding, one convolution, a maximum over three regions (before,
    inside and after the token) and a logistic output."""

    embed: np.ndarray
    conv: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    KERNEL = 5
    REGIONS = ((0, BEFORE - 4), (BEFORE, BEFORE + INSIDE - 4), (BEFORE + INSIDE - 4, WIDTH - 4))

    @classmethod
    def fresh(cls, seed: int, chars: int = 8, filters: int = 24) -> CharNet:
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(0, 0.5, (128, chars)),
            rng.normal(0, (2 / (cls.KERNEL * chars)) ** 0.5, (cls.KERNEL * chars, filters)),
            np.zeros(filters),
            rng.normal(0, 0.1, 3 * filters + 1),
        )

    def _forward(self, codes: np.ndarray) -> tuple:
        seen = self.embed[codes]
        taps = np.concatenate([seen[:, k : WIDTH - self.KERNEL + 1 + k] for k in range(self.KERNEL)], axis=2)
        maps = taps @ self.conv + self.bias
        best = [a + maps[:, a:b].argmax(axis=1) for a, b in self.REGIONS]
        rows, cols = np.arange(len(codes))[:, None], np.arange(maps.shape[2])[None]
        pooled = np.concatenate([np.maximum(maps[rows, at, cols], 0) for at in best] + [np.ones((len(codes), 1))], axis=1)
        return taps, best, pooled, pooled @ self.out

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = [self._forward(codes[k : k + 1024])[3] for k in range(0, len(codes), 1024)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * self.logits(codes) + self.shift)))

    def fit(self, codes: np.ndarray, secret: np.ndarray, seed: int, epochs: int = 12, rate: float = 0.015) -> None:
        """Adam on the logistic loss, with steps that shrink to nothing."""
        rng = np.random.default_rng(seed)
        weights = [self.embed, self.conv, self.bias, self.out]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        chars, filters = self.embed.shape[1], self.conv.shape[1]
        steps = epochs * -(-len(codes) // 128)
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for k in range(0, len(order), 128):
                rows = order[k : k + 128]
                taps, best, pooled, logit = self._forward(codes[rows])
                error = (1 / (1 + np.exp(-logit)) - secret[rows]) / len(rows)
                back = error[:, None] * self.out[None, :-1] * (pooled[:, :-1] > 0)
                d_conv, d_embed = np.zeros_like(self.conv), np.zeros_like(self.embed)
                for r, at in enumerate(best):
                    part = back[:, r * filters : (r + 1) * filters]
                    seen = taps[np.arange(len(rows))[:, None], at]
                    d_conv += np.einsum("nf,nfc->cf", part, seen)
                    d_seen = part[:, :, None] * self.conv.T[None]
                    for tap in range(self.KERNEL):
                        chars_at = codes[rows][np.arange(len(rows))[:, None], at + tap]
                        np.add.at(d_embed, chars_at, d_seen[:, :, tap * chars : (tap + 1) * chars])
                d_bias = back.reshape(len(rows), 3, filters).sum(axis=(0, 1))
                step += 1
                for i, grad in enumerate((d_embed, d_conv, d_bias, pooled.T @ error)):
                    mean[i] = 0.9 * mean[i] + 0.1 * grad
                    square[i] = 0.999 * square[i] + 0.001 * grad**2
                    weights[i] -= rate * (1 - step / steps) * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, codes: np.ndarray, secret: np.ndarray) -> None:
        """Fit a slope and an offset to the logits by Newton steps, so that the
        output is a probability; the ridge keeps them finite on separable data."""
        x = np.stack([self.logits(codes), np.ones(len(codes))], axis=1)
        w = np.array([1.0, 0.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ w))
            slope = x.T @ (p - secret) + 0.1 * (w - [1.0, 0.0])
            w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        self.scale, self.shift = map(float, w)

    def choose_threshold(self, scores: Sequence[float], recall: float) -> None:
        """The highest threshold that at least ``recall`` of the secrets with these
        ``scores`` reach."""
        self.threshold = max(float(np.sort(scores)[int((1 - recall) * len(scores))]), 0.0)


def made_up_findings(n: int, seed: int) -> list[tuple[str, int, int, int]]:
    """``n`` labelled tokens in context: ``text, start, end, secret``.

    The secrets are random keys in common alphabets and lengths, some without a
    digit; the others are what long tokens usually are: numbers, dates, versions,
    file names, addresses, identifiers, long words, words run together and lines of
    one mark.  All of it is invented from the seed.
    """
    rng = np.random.default_rng(seed)
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = [digits + "abcdef", letters + digits, letters + letters.upper() + digits, letters + letters.upper() + digits + "+/", letters.upper() + digits, letters + letters.upper()]
    # Sounds that words of European languages are built from.
    onsets = "b bl br c ch cl d dr f fr g gr h j k kr l m n p pr qu r s sch sh sp st str t th tr v w z".split() + [""] * 6
    vowels = "a e i o u a e i o u e e ai au ea ee ei eu ie io ou ue".split()
    codas = "n r s t l m n r ng nd nt ch cht st rt ck ss tz pf ft rn ble".split() + [""] * 16

    def pick(sounds: list[str]) -> str:
        return sounds[rng.integers(0, len(sounds))]

    def draw(alphabet: str, size: int) -> str:
        return "".join(alphabet[i] for i in rng.integers(0, len(alphabet), size))

    def word() -> str:
        return "".join(pick(onsets) + pick(vowels) + pick(codas) for _ in range(rng.integers(1, 5)))

    def harmless() -> str:
        kind = rng.integers(0, 13)
        number = draw(digits, int(rng.integers(1, 6)))
        return [
            lambda: draw(digits, int(rng.integers(16, 24))),
            lambda: f"20{draw(digits, 2)}-0{draw('123456789', 1)}-1{draw(digits, 1)}_{draw('012', 1)}{draw(digits, 5)}",
            lambda: f"{word()}-{word()}-{draw(digits, 1)}.{draw(digits, 2)}.{draw(digits, 1)}",
            lambda: f"/{word()}/{word()}/{word()}_{number}.{word()[:3]}",
            lambda: f"www.{word()}{word()}.com/{word()}/{number}",
            lambda: f"{word()}{word()}{word()}{word()}{number}",
            lambda: f"{word()}_{word()}_{word()}_{number}",
            lambda: "=" * int(rng.integers(10, 20)) + number + "-" * 6,
            lambda: JOINTS[rng.integers(0, 6)] * int(rng.integers(16, 80)),
            lambda: "".join(word() for _ in range(6)),
            lambda: "".join(word().capitalize() for _ in range(6)),
            lambda: "-_./"[rng.integers(0, 4)].join(word() for _ in range(6)),
            lambda: "".join(pick(codas) + word() for _ in range(4)),
        ][kind]()

    out = []
    for i in range(n):
        secret = i % 2
        token = draw(alphabets[rng.integers(0, len(alphabets))], int(rng.integers(16, 65))) if secret else harmless()
        token = token if len(token) >= 16 else token + word() * 6
        lead = " ".join(word() for _ in range(5))
        # Keys also stand next to what a pattern finds.
        joined = f"AKIA{draw(alphabets[4], 16)}{'/=:'[rng.integers(0, 3)]}"
        hint = ["key: ", "auth=", "bearer ", "credential ", joined, "", "", "", ""][rng.integers(0, 9)] if secret else ["", "no. ", "see ", "id: "][rng.integers(0, 4)]
        text = f"{lead} {hint}"
        if not secret and rng.integers(0, 5) == 0:
            text, token = text.upper(), token.upper()
        out.append((f"{text}{token} {word()} {word()}", len(text), len(text) + len(token), secret))
    return out


def train(findings: Sequence[tuple[str, int, int, int]], recall: float = 0.98, seed: int = 5) -> CharNet:
    """Fit on three fifths of the labelled findings, calibrate on one fifth and
    choose the threshold on the last."""
    fold = np.random.default_rng(seed).permutation(len(findings)) * 5 // len(findings)
    views, secret, part = [], [], []
    for (text, start, end, label), own in zip(findings, fold, strict=True):
        for a, b in candidates(text, base_spans(text)):
            if a < end and start < b:
                views.append(windows(text, a, b)[0])
                secret.append(label)
                part.append(own)
    codes, secret, part = encode(views), np.array(secret, "float64"), np.array(part)
    net = CharNet.fresh(seed)
    net.fit(codes[part < 3], secret[part < 3], seed)
    net.calibrate(codes[part == 3], secret[part == 3])
    net.choose_threshold([secret_score(net, *f[:3]) for f, own in zip(findings, fold, strict=True) if own == 4 and f[3]], recall)
    return net


def secret_score(net: CharNet, text: str, start: int, end: int) -> float:
    """How surely a known secret is found: 1 by a pattern, 0 if it is no candidate."""
    base = base_spans(text)
    if any(a < end and start < b for a, _, b in base):
        return 1.0
    views = [v for a, b in candidates(text, base) if a < end and start < b for v in windows(text, a, b)]
    return float(net.probability(encode(views)).max()) if views else 0.0


def find_spans(texts: Sequence[str | None], net: CharNet) -> list[list[Span]]:
    """All findings of each text by start, then kind; model findings never
    overlap base ones."""
    found, views, owner = [], [], []
    for i, text in enumerate(texts):
        found.append(base_spans(text) if text else [])
        for start, end in candidates(text, found[i]) if text else ():
            for view in windows(text, start, end):
                views.append(view)
                owner.append((i, start, end))
    if views:
        sure = net.probability(encode(views)) >= net.threshold
        for i, start, end in {o for o, s in zip(owner, sure, strict=True) if s}:
            found[i].append((start, 3, end))
    return [sorted(spans) for spans in found]


def secret_spans(text: str | Column, net: CharNet) -> Column:
    """Column of the findings: array of ``kind, start, end`` in code points,
    empty for NULL and empty texts."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        spans = find_spans(texts.tolist(), net)
        return pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in s] for s in spans], dtype=object)

    return scan(text)


def redacted(text: str | Column, net: CharNet, mark: str = "[SECRET]") -> Column:
    """The text with each finding, overlapping ones together, replaced by
    ``mark``; NULL stays NULL."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, find_spans(texts.tolist(), net), strict=True):
            parts, at = [], 0
            for start, _, end in spans:
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    return clean(text)
