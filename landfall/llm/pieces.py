"""Encode texts into SentencePiece ids, and decode ids into text.

For a merge-type (BPE) model, the ids of every prefix of a string are those
of a shorter prefix plus one last piece. An automaton reports all pieces that
end at each character; a piece is the last one of that prefix exactly if it
stays apart from the last piece before it when the two are merged by
themselves. The table of last pieces is filled from left to right in linear
time, and the ids are read from it backwards.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.text_arrays import documents
from landfall.sources.tables import read_table

SPACE = "▁"
LETTER, MARK = "[A-Za-zÀ-ɏ]", '[.,!?;:|"]'
#: Words in use that a task remembers, and as many from before.
REMEMBERED = 180_000
#: Longer keys, such as whole lines in scripts without spaces, seldom return and are not remembered.
LONGEST_REMEMBERED = 48


class Remembered(dict):
    """A dictionary that computes missing values, and forgets those unused for long."""

    def __init__(self, compute, most: int = REMEMBERED) -> None:
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key):
        if len(key) > LONGEST_REMEMBERED:
            return self.compute(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self[key] = value
        return value


class PieceCoder:
    """Encoder and decoder for one merge-type SentencePiece model file."""

    def __init__(self, model_file: str) -> None:
        import ahocorasick
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        special = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.pieces = {i: model.id_to_piece(i) for i in every}
        self.ids = {piece: i for i, piece in self.pieces.items() if i not in special}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(self.pieces[i][1:-1], 16): i for i in every if model.is_byte(i)}
        self.bytes = {i: byte for byte, i in self.byte_ids.items()}
        self.hidden = {i for i in special if i not in self.bytes and not model.is_unknown(i)}
        self.letters = set("".join(self.ids))
        self.automaton = ahocorasick.Automaton()
        for piece in self.letters | set(self.ids):
            self.automaton.add_word(piece, (piece, len(piece) - 1))
        self.automaton.make_automaton()
        # No piece runs over from a word into the next space, so words are
        # encoded one by one; nor does any hold a line break.
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids) and "\n" not in self.letters
        pattern = f"{SPACE}*[^{SPACE}\\n]+|{SPACE}+|\\n" if apart else r"(?s:.+)"
        # Nor, mostly, does a piece run from letters into a punctuation mark.
        if apart and not any(re.search(LETTER + MARK, piece) for piece in self.ids):
            pattern = f"{SPACE}*{LETTER}+(?={MARK})|{pattern}"
        self.words = re.compile(pattern)
        self.apart = Remembered(
            lambda left: Remembered(lambda right: self.merged(left + right) == ([left, right] if left else [right]))
        )
        self.word_ids = Remembered(self.encode_word)
        self.word_forms = Remembered(self.word_form)

    def merged(self, text: str) -> list[str]:
        """Merge a short text by the model's rule: best score first, then leftmost."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: scores.get(parts[i] + parts[i + 1], -float("inf")))
            if parts[best] + parts[best + 1] not in scores:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The ids of a text that no piece leaves, from its table of last pieces."""
        last: list[str | None] = [None] * (len(word) + 1)
        last[0] = ""
        if not self.letters.issuperset(word):
            last[1:] = [None if c in self.letters else c for c in word]
        # The table's first entry moves to its end, so that last[i] is the piece ending at i.
        last.append(last.pop(0))
        apart, known = self.apart, -1
        for end, (piece, back) in self.automaton.iter(word):
            if end != known and (before := last[end - back - 1]) is not None and apart[before][piece]:
                last[end] = piece
                known = end
        found, end = [], len(word) - 1
        while end >= 0:
            piece = last[end]
            if piece in self.ids:
                found.append(self.ids[piece])
            elif self.byte_ids:
                found.extend(self.byte_ids[byte] for byte in reversed(piece.encode()))
            else:
                found.append(self.model.unk_id())
            end -= len(piece)
        return tuple(reversed(found))

    def word_form(self, word: str) -> tuple[str, str]:
        """The ids of a word, written out, and the text decoded from them."""
        ids = self.encode_word(word)
        return " ".join(map(str, ids)), self.spelled(ids)

    def split(self, text: str) -> list[str]:
        """The text in the model's normal form, cut where no piece crosses."""
        return self.words.findall(self.model.normalize(text))

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, with the end id."""
        return [i for word in self.split(text) for i in self.word_ids[word]] + [self.model.eos_id()]

    def spelled(self, ids: Iterable[int]) -> str:
        """The text of ids as it stands within a longer text."""
        out = bytearray()
        for i in ids:
            if i in self.bytes:
                out.append(self.bytes[i])
            elif i not in self.hidden:
                out += self.pieces[i].encode()
        return out.decode("utf-8", "replace").replace(SPACE, " ")

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; the space that encoding puts first is taken off."""
        return self.spelled(ids).removeprefix(" ")


@functools.cache
def worker_coder(model_file: str) -> PieceCoder:
    """The coder of this Python process: later tasks find its tables and words ready."""
    return PieceCoder(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of each whole text with the end id.

    A null or empty text has the end id alone. Repeated rows are encoded each
    on its own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_coder(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = pa.array([coder.encode(t) for t in rows.column("text").to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids], names=["doc_id", "ids"])

    return documents(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them.

    Both follow from each word's ids, so neither the ids nor the decoded
    texts leave the task. ``lossless`` tells whether decoding gave the text
    back.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = worker_coder(model_file)
        known = coder.word_forms
        end = str(coder.model.eos_id())
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            counts, of_ids, of_texts, same = [], [], [], []
            for value in batch.column("text"):
                text = value.as_py()
                words = [known[word] for word in coder.split(text)]
                ids = " ".join([*(ids for ids, _ in words), end])
                decoded = "".join([spelled for _, spelled in words]).removeprefix(" ")
                counts.append(ids.count(" ") + 1)
                of_ids.append(sha(ids))
                of_texts.append(sha(decoded))
                same.append(decoded == text)
            columns = [batch.column("doc_id"), *map(pa.array, (counts, of_ids, of_texts, same))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "lossless"])

    return documents(docs).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, lossless boolean"
    )


def piece_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode every text of ``documents``.

    The model file defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return round_trip_digests(read_table(spark, folder, "documents"), model_file)
