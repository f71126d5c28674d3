"""Counts from flat token files, with documents that run across blocks."""

import random

import numpy as np

from landfall.llm import token_files


def test_documents_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 64)
    rng, expected = random.Random(3), []
    for k in range(4):
        sizes = [rng.choice([0, 1, 5, 63, 64, 65, 500]) for _ in range(20)]
        ids = np.concatenate([np.append(rng.choices([1, 3, 512, 30_000], k=n), 2) for n in sizes] + [[7] * k])
        ids.astype("<u2").tofile(tmp_path / f"{k}.bin")
        expected += [(f"{k}.bin", i, n, True) for i, n in enumerate(sizes)] + ([(f"{k}.bin", 20, k, False)] if k else [])
    (tmp_path / "empty.bin").touch()
    rows = token_files.document_tokens(spark, str(tmp_path), end_id=2).collect()
    assert sorted((r.file.rsplit("/", 1)[1], r.doc_no, r.n_tokens, r.complete) for r in rows) == sorted(expected)
