import hashlib

from made_up import documents, odd_texts

from landfall.llm import fingerprints


def edited_texts(texts):
    order = sorted(((i, t or "") for i, t in texts), key=lambda row: -row[0])
    out = {}
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        out[i] = (text, after, text[: len(text) - half] + after[:half])
    return out


def test_edited_texts_and_likeness(spark):
    texts = odd_texts()
    expected = edited_texts(texts)
    rows = fingerprints.compare_with_next(documents(spark, texts)).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(expected)
    by_text = {}
    for r in rows:
        text, after, edited = expected[r["doc_id"]]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert by_text.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert by_text.setdefault(edited, r["edited_fingerprint"]) == r["edited_fingerprint"]
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        if len(text) > 150 and len(set(text)) > 5:
            assert r["near_edited"] > 0.15
        if text == after:
            assert r["near_next"] == 1
    # Texts that differ in a few characters may share one.
    assert len(set(by_text.values())) > 0.9 * len(by_text)


def test_a_fingerprint_depends_on_the_text_alone(spark):
    texts = [t for _, t in odd_texts() if t]
    together = fingerprints.fingerprints(texts)
    assert all((fingerprints.fingerprints([t])[0] == f).all() for t, f in zip(texts, together))
    assert fingerprints.likeness(together[0], together[0]) == 1


def test_small_tables_and_repeated_rows(spark):
    run = lambda texts: fingerprints.compare_with_next(documents(spark, texts)).collect()
    assert run([]) == [] and run([(None, "x")]) == []
    (alone,) = run([(5, "one text of its own")])
    assert alone["near_next"] == 1 and alone["edited_sha256"] == hashlib.sha256(b"one text oone text ").hexdigest()
    rows = run([(1, "a b c d e f g h"), (1, "a b c d e f g h"), (1, None), (2, "")])
    assert sorted((r["doc_id"], r["n_chars"]) for r in rows) == [(1, 0), (1, 15), (1, 15), (2, 0)]
