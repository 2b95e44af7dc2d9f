"""Byte-pair encoding and decoding of whole texts, split at forced boundaries.

A pair of neighbouring bytes that lies inside no token of the vocabulary can never be
merged over, so the text can be cut there: the pieces are encoded on their own and their
ids put one after another. White space gives most cuts (no token holds any); the pairs
read off the vocabulary cut long runs without white space. Short pieces repeat, so their
ids are remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from replyscope.llm.words import text_slices
from replyscope.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
# Remembered pieces per task; when full, the memory starts afresh.
REMEMBERED = 250_000
# Pieces of more characters than this are not remembered.
LONG_PIECE = 40
# Printable ASCII and accented Latin letters: here normalizing is lower-casing, and the
# vocabulary's split rule comes down to LATIN_WORDS.
LATIN = re.compile(r"[!-~À-ÖØ-öø-įı-ſ]+")
LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-įı-ſ]+|[0-9]|[^ a-z0-9ß-öø-įı-ſ]+")


class RememberedPieces(dict):
    """Ids of pieces, packed as 32-bit integers; an unknown piece is encoded when first asked for."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: bytes) -> bytes:
        ids = np.array(self.encode(piece.decode()), np.int32).tobytes()
        if len(piece) <= LONG_PIECE:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def byte_alphabet() -> dict[int, int]:
    """The vocabularies' letter for each byte: itself if it prints, else the next one from code point 256."""
    hidden = [*range(33), *range(127, 161), 173]
    return {byte: 256 + i for i, byte in enumerate(hidden)}


class PieceEncoder:
    """Encodes and decodes texts with the vocabulary, merges and rules of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        rules, model = Tokenizer.from_file(path), settings["model"]
        self.normalize = rules.normalizer.normalize_str
        self.split_words = rules.pre_tokenizer.pre_tokenize_str
        # The same merges with and without the mark of a word's end, for a word's last fragment and the others.
        self.merge_last = rules.model.tokenize
        self.merge_inner = BPE(vocab=model["vocab"], merges=[tuple(m) for m in model["merges"]]).tokenize
        self.letters = byte_alphabet()
        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.tokens = {i: t for t, i in {**model["vocab"], **special}.items()}
        self.special = {t.encode(): i for t, i in special.items()}
        names = sorted(self.special, key=len, reverse=True)
        self.find_special = re.compile(b"(" + b"|".join(map(re.escape, names)) + b")")
        bare = [t.removesuffix(model["end_of_word_suffix"]) for t in model["vocab"]]
        self.joinable = {t[i : i + 2] for t in bare for i in range(len(t) - 1)}
        self.pieces = RememberedPieces(self.encode_piece)

    def words(self, piece: str) -> list[str]:
        """Normalized words of a piece, in the vocabulary's byte alphabet."""
        if LATIN.fullmatch(piece):
            words = LATIN_WORDS.findall(piece.lower())
            return words if piece.isascii() else [w.encode().decode("latin-1").translate(self.letters) for w in words]
        return [word for word, _ in self.split_words(self.normalize(piece))]

    def fragments(self, word: str) -> list[str]:
        """Cut a word between bytes that are neighbours in no token."""
        pairs = map("".join, zip(word, word[1:]))
        if self.joinable.issuperset(pairs):
            return [word]
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joinable), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of a piece of text that starts and ends at white space or the text's ends."""
        out: list[int] = []
        for word in self.words(piece):
            *inner, last = self.fragments(word)
            for part in inner:
                out += [t.id for t in self.merge_inner(part)]
            out += [t.id for t in self.merge_last(last)]
        return out

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a whole text in UTF-8, as 32-bit integers; special tokens written out in it become their ids."""
        if not text:
            return b""
        out = []
        for part in self.find_special.split(text):
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            else:
                out += map(self.pieces.__getitem__, part.split())  # bytes are split at ASCII white space only
        return b"".join(out)

    def decode(self, ids: list[int] | None) -> str:
        """The tokens' text joined by blanks, as a vocabulary without a decoder gives it; unknown ids are skipped."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in ids or () if i in tokens])


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _id_lists(packed: list[bytes]) -> pa.ListArray:
    """Ids packed as 32-bit integers, as a list for each text."""
    ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(packed), np.int32)))


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, token_ids)`` of every row's whole text.

    A null or empty text has no ids. Repeated rows and null ids are kept as they are; other
    columns are ignored. Every executor reads the vocabulary at ``path``.
    """
    path = vocabulary_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceEncoder(path)
        for batch in batches:
            for part in text_slices(batch):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                ids = _id_lists([codec.encode(t) for t in texts])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, token_ids array<int>")


def decode_ids(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of each row's ``token_ids``; null or no ids give an empty text."""
    path = vocabulary_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceEncoder(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array([codec.decode(ids) for ids in part.column("token_ids").to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "token_ids", "decoded"])

    plain = encoded.select("doc_id", "token_ids")
    return plain.mapInArrow(run, "doc_id long, token_ids array<int>, decoded string")


def encode_and_decode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, token_ids, decoded)`` of every row, as ``decode_ids(encode_texts(docs))`` gives it.

    Both happen in one pass, so that a task holds the vocabulary once.
    """
    path = vocabulary_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceEncoder(path)
        for batch in batches:
            for part in text_slices(batch):
                packed = [codec.encode(t) for t in part.column("text").cast(pa.binary()).to_pylist()]
                texts = pa.array([codec.decode(np.frombuffer(ids, np.int32).tolist()) for ids in packed], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _id_lists(packed), texts], ["doc_id", "token_ids", "decoded"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, token_ids array<int>, decoded string"
    )


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every row's text and return its token count and the digests of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by one blank) and
    ``decoded_sha256`` (the decoded text in UTF-8), in lowercase hex.
    """
    return encode_and_decode(docs, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every stored document under the default vocabulary."""
    return token_digests(read_table(spark, base, "documents"))
