import hashlib
import re

import pytest

from newsrank.llm import decontamination, jobs

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
UPPER = str.maketrans({c: chr(c - 32) for c in range(97, 123)})


def read(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(docs, items):
    """Word numbers inside test windows and the items' ids, per document text."""
    owners = {}
    for key, text in items:
        words = read(text)
        width = min(10, len(words))
        for i in range(len(words) - width + 1 if width else 0):
            owners.setdefault(tuple(words[i : i + width]), set()).add(key)
    out = {}
    for _, text in docs:
        words, hits, found = read(text), set(), set()
        for width in range(1, 11):
            for i in range(len(words) - width + 1):
                own = owners.get(tuple(words[i : i + width]))
                if own:
                    hits.update(range(i, i + width))
                    found |= own
        out[text] = (len(words), sorted(hits), sorted(str(k) for k in found if k is not None))
    return out


@pytest.fixture(scope="module")
def items(odd_rows):
    # Made-up test items: passages of the documents, some shorter than a window.
    texts = [odd_rows[i][1].replace(" ", ", ").translate(UPPER) for i in (2, 7, 14, 30, 31)]
    cut = [" ".join(odd_rows[i][1].split()[3:6]) for i in (40, 41)]
    return [*enumerate([*texts, *cut, None, "", " .,; ", "again"]), (0, "again and again"), (None, odd_rows[50][1])]


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 400])
def test_same_passages_as_by_brute_force(spark, odd_docs, odd_rows, items, part_bytes):
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_passages(odd_docs, tests, part_bytes=part_bytes).collect()
    expect = expected([r[:2] for r in odd_rows], items)
    assert len(got) == len(odd_rows) and sum(bool(r["hits"]) for r in got) > 20
    for r in got:
        assert (r["n_words"], r["hits"], r["items"]) == expect[r["text"]]


def test_passages_or_documents_are_removed(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(
        [(1, "Start. One two, three; four five six seven eight nine TEN! End."), (2, "nothing here"), (3, None)], "doc_id long, text string"
    )
    tests = spark.createDataFrame([(5, "one two three four five six seven eight nine ten")], "item_id long, text string")
    kept = {r["doc_id"]: r["text"] for r in decontamination.remove_passages(docs, tests).collect()}
    assert kept == {1: "Start. ! End.", 2: "nothing here", 3: None}
    whole = decontamination.remove_passages(docs, tests, whole_documents=True)
    assert sorted(r["doc_id"] for r in whole.collect()) == [2, 3]
    assert decontamination.find_passages(no_docs, tests).count() == 0
    assert all(not r["hits"] for r in decontamination.find_passages(odd_docs, tests.limit(0)).collect())


def test_report_of_a_folder(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [spark.read.parquet(f"{folder}/{t}.parquet").select(k, "text").collect() for t, k in (("documents", "doc_id"), ("benchmark", "item_id"))]
    expect = expected(*rows)
    text = dict(rows[0])
    got = jobs.find_test_passages(spark, folder).collect()
    assert len(got) == len(rows[0]) and any(r["contaminated"] for r in got)
    for r in got:
        words, hits, found = expect[text[r["doc_id"]]]
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert tuple(r)[1:] == (words, len(hits), len(found), digest, bool(hits))
