import numpy as np
import xxhash

from newsrank.llm.simhash import near_duplicates, near_links


def plain_fingerprint(text: str | None, width: int = 4) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints: list[int], bits: int) -> list[int]:
    """Smallest position reachable from each fingerprint, by comparing all pairs."""
    values = np.array(prints, "u8")
    near = np.bitwise_count(values[:, None] ^ values[None]) <= bits
    label = np.arange(len(prints))
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return label.tolist()
        label = new


def test_fingerprints_and_groups(odd_docs, odd_rows):
    docs = odd_docs.where("doc_id is not null and doc_id <> 21")
    got = {r["doc_id"]: (r["print"] % 2**64, r["component_id"]) for r in near_duplicates(docs).collect()}
    rows = [r for r in odd_rows[:120] if r[0] != 21]
    prints = [plain_fingerprint(r[1]) for r in rows]
    groups = grouped(prints, 4)
    assert got == {r[0]: (p, rows[g][0]) for r, p, g in zip(rows, prints, groups, strict=True)}
    assert near_duplicates(odd_docs).count() == len(odd_rows)


def test_all_near_fingerprints_link_even_in_dense_groups(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**64, 40, dtype="u8")
    prints = []
    for i in range(1200):
        value = int(centres[i % 40 if i % 3 else 0])
        for bit in rng.choice(64, rng.integers(0, 6), replace=False):
            value ^= 1 << int(bit)
        prints.append(value)
    prints = sorted(set(prints))
    signed = np.array(prints, "u8").view("i8").tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    at = {p: i for i, p in enumerate(signed)}
    expect = grouped(prints, 4)
    for limit in (50, 4000):
        links = near_links(frame, 4, limit).collect()
        label = list(range(len(prints)))
        changed = True
        while changed:
            changed = False
            for a, b in links:
                low = min(label[at[a]], label[at[b]])
                changed |= label[at[a]] != low or label[at[b]] != low
                label[at[a]] = label[at[b]] = low
        assert label == expect


def test_empty_table(no_docs):
    assert near_duplicates(no_docs).count() == 0
