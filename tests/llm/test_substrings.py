import hashlib

import numpy as np

from newsrank.llm.substrings import WINDOW, common_seeds, mixed, remove_repeats, seeds
from newsrank.llm.text import coded_words


def expected(rows: list[tuple]) -> dict:
    """Removed and kept words of distinct ``(id, text)`` rows with distinct ids."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            if window in seen:
                gone.update(range(i, i + WINDOW))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out[key] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_same_words_removed_as_by_brute_force(odd_docs, odd_rows):
    single = {r[0]: r[1] for r in odd_rows[:120]}
    docs = odd_docs.where("doc_id is not null and text is distinct from 'another text under a used id'")
    got = remove_repeats(docs.repartition(7)).collect()
    expect = expected(list(single.items()))
    assert len(got) == 122 and sum(r["n_removed"] for r in got) > 1000
    for r in got:
        assert (r["n_words"], r["n_removed"], hashlib.sha256(r["kept"].encode()).hexdigest()) == expect[r["doc_id"]]


def test_rows_without_id_and_empty_tables(odd_docs, odd_rows, no_docs):
    assert remove_repeats(odd_docs).count() == len(odd_rows)
    assert remove_repeats(no_docs).count() == 0


def test_a_common_phrase_does_not_gather_its_windows(spark):
    # Made-up texts: one phrase among different words, and a passage that returns.
    rng = np.random.default_rng(5)
    passage = " ".join(f"p{k}" for k in range(30))
    # The phrase with the smallest code draws every window that it stands in.
    phrase = min((["very", "common", f"phrase{k}"] for k in range(2000)), key=lambda p: mixed(coded_words(" ".join(p).encode())[2], 3)[0])
    rows = []
    for i in range(3000):
        own = [f"w{n}" for n in rng.integers(0, 10**9, 40)]
        own[20:20] = phrase
        rows.append((i, " ".join(own) + (" " + passage if i % 100 == 0 else "")))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    texts = frame.selectExpr("doc_id as doc", "0L as version", "text")
    codes = coded_words(" ".join(t for _, t in rows).encode())[2]
    most = [np.unique(seeds(codes, c), return_counts=True)[1].max() for c in (np.zeros(0, "u8"), common_seeds(texts, 2000))]
    assert most[0] > 40_000 and most[1] < 2000
    expect = expected(rows)
    for limit in (0, 2000):
        for r in remove_repeats(frame, seed_limit=limit).collect():
            assert (r["n_words"], r["n_removed"], hashlib.sha256(r["kept"].encode()).hexdigest()) == expect[r["doc_id"]]
