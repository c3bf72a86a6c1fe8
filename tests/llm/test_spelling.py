import random
import re
from collections import Counter

import pytest

from newsrank.llm.spelling import LETTERS, count_words, group_variants, near_words


def neighbours(word, alphabet):
    """All strings one edit away, over the letters of ``alphabet``."""
    out = {word[:i] + word[i + 1 :] for i in range(len(word))}
    out |= {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in alphabet}
    out |= {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in alphabet}
    return out - {word}


def expected(counts):
    alphabet = set("".join(counts))
    near = {w: [v for v in neighbours(w, alphabet) if v in counts] for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root] is not None:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


@pytest.mark.parametrize("letters", ["ab", "abcdefghijé", "abcdefghijklmnopqrstuvwxyzßüÿ"])
def test_same_groups_as_by_brute_force(spark, letters):
    # Made-up words, many of them edits of others.
    rng = random.Random(7)
    words = ["".join(rng.choices(letters, k=rng.randint(5, 12))) for _ in range(300)]
    for _ in range(900):
        word = rng.choice(words)
        words.append(rng.choice(sorted(neighbours(word, set(letters)))))
    words += ["x" * 30_000, "x" * 30_001]
    counts = {w: rng.choice([3, 4, 6, 9, 30, 100, 1000]) for w in words if len(w) >= 5}
    got = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)).collect()
    long = {w for w in counts if len(w) > 100}
    expect = expected({w: n for w, n in counts.items() if w not in long})
    assert len(got) == len(counts)
    assert {r["word"]: tuple(r)[1:] for r in got if r["word"] not in long} == expect
    assert all(r["n_near"] == 1 for r in got if r["word"] in long)
    assert sum(v[0] is not None for v in expect.values()) > 50


def test_word_counts(odd_docs, odd_rows, no_docs):
    counts = Counter()
    for row in odd_rows:
        text = "".join(c.lower() if c < "\x80" else c for c in row[1] or "")
        counts.update(w for w in re.findall(LETTERS, text))
    got = {r["word"]: r["n"] for r in count_words(odd_docs).collect()}
    assert got == {w: n for w, n in counts.items() if n >= 3} and len(got) > 50
    assert group_variants(count_words(no_docs)).count() == 0


def test_words_are_not_broadcast(spark, capsys):
    words = spark.createDataFrame([(1, "house", 9), (2, "houses", 3), (3, "mouse", 4)], "id long, word string, n long")
    near_words(words).explain()
    group_variants(words.select("word", "n")).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") >= 4 and "Broadcast" not in plans
