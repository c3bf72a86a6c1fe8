"""The report of a folder against a plain reading of the three patterns."""

import hashlib
import os
import re

import pytest

from newsrank.llm import jobs

PATTERNS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_base_findings(spark, data_dir, folder):
    folder = os.path.join(data_dir, folder)
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    got = jobs.find_secrets(spark, folder).collect()
    assert {r["doc_id"] for r in got} == set(texts)
    for r in got:
        spans = []
        for kind, (name, pattern, least) in enumerate(PATTERNS):
            spans += [(m.start(), kind, m.end(), name) for m in re.finditer(pattern, texts[r["doc_id"]] or "") if len(m[1]) >= least]
        listed = [f"{name}:{a}:{b}" for a, _, b, name in sorted(spans)]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in r["spans"].split(",") if s and not s.startswith("model")] == listed
