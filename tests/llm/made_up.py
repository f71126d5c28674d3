"""Documents made up for the tests, odd ones included."""

import random
import re

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words long, label string, kept string, name string"


def documents(spark, texts):
    """One row for each ``(doc_id, text)``, with columns whose names operators use themselves."""
    rows = [(i, t, "en", f"s{i % 4}" if i and i % 7 else None, len(t or ""), 1, "x", "y", None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Prose with copies, near copies, shared passages, nulls, blanks and one long text."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdeilmnorst") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)) + "."
    shared, base = prose(60), prose(200).split(" ")
    texts = [None, "", "  \n\t ", "one", "one", "One  two\nthree", "one two three", "x" * 5000, "ab " * 900, "é ß 日本語 😀"]
    texts += [prose(120) for _ in range(6)] + [prose(30) + "\n" + shared + "\n" + prose(40) for _ in range(5)]
    for i in range(8):
        near = list(base)
        near[20 * i] = "changed"
        texts.append(" ".join(near))
    texts += [" ".join(base)] * 3 + [prose(20_000)]
    return list(enumerate(texts, start=1))
