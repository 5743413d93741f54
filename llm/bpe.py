"""Byte-pair encoding through a table of distinct words, and decoding through a table of pieces.

Byte-pair merges never cross the edge between a word and the white space after
it, so a text can be encoded word by word.  Each task keeps a table of the words
it has met with their ids: a word is encoded once, and the ids are joined back
to every place where it stands.  Decoding joins ids to their pieces.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fixturelake.sources.tables import read_table

from llm.common import in_small_batches, text_blocks

MODEL_FILE = "byte_bpe_50k.json"
TABLE_WORDS = 300_000
# White space as the tokenizer sees it; words are cut only before these four.
_WORD = re.compile(r"[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+")
_OTHER_SPACE = re.compile("[\x0b\x0c\x85\xa0  -     　]")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the pieces of byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTable:
    """Ids by word and bytes by id, for one tokenizer."""

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = {t["content"]: t["id"] for t in json.loads(model)["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        symbols = byte_symbols()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in vocabulary.items():
            self.pieces[i] = piece.encode() if piece in added else bytes(symbols[c] for c in piece)
        self.ids: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.ids) > TABLE_WORDS:
            self.ids.clear()
        # texts with rarer white space or special tokens, which may span words, go whole
        whole = [bool(_OTHER_SPACE.search(t) or self.special.search(t)) for t in texts]
        words = [[] if w else _WORD.findall(t) for t, w in zip(texts, whole)]
        new = list({w for text in words for w in text if w not in self.ids})
        self.ids.update(zip(new, self._encode(new)))
        rest = iter(self._encode([t for t, w in zip(texts, whole) if w]))
        return [next(rest) if w else b"".join(map(self.ids.__getitem__, text)) for text, w in zip(words, whole)]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(2)
def _table(model: str) -> WordTable:
    """One table for each Python worker and tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTable(model)


def _encode_texts(model: str):
    def run(batches):
        table = _table(model)
        for batch in batches:
            for first, _, offsets in text_blocks(batch.column("text")):
                rows = batch.slice(first, len(offsets) - 1)
                ids = table.encode([t or "" for t in rows.column("text").to_pylist()])
                ends = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.record_batch([rows.column("row"), pa.ListArray.from_arrays(pa.array(ends), flat)], names=["row", "ids"])

    return run


def _decode_ids(model: str):
    def run(batches):
        table = _table(model)
        for batch in batches:
            texts = [table.decode(i.values.to_numpy().astype("<u4").tobytes()) if i.is_valid else None for i in batch.column("ids")]
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    return run


def _digest_texts(model: str):
    def run(batches):
        table = _table(model)
        for batch in batches:
            for first, _, offsets in text_blocks(batch.column("text")):
                rows = batch.slice(first, len(offsets) - 1)
                ids = table.encode([t or "" for t in rows.column("text").to_pylist()])
                yield pa.record_batch([rows.column("row"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                                       pa.array([hashlib.sha256(table.decode(i).encode()).hexdigest() for i in ids])], names=["row", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def model_text(folder: str | None = None, name: str = MODEL_FILE) -> str:
    """A tokenizer file's content, which travels to the tasks; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _packed(df: DataFrame, column: str) -> tuple[DataFrame, str]:
    rows = in_small_batches(df).select(F.struct("*").alias("row"), F.col(column))
    return rows, rows.schema["row"].dataType.simpleString()


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Each row of ``docs`` (as the struct ``row``) with the token ids of its whole text.

    ``model`` is a byte-level tokenizer's JSON.  A null text has no ids.  Special
    tokens that stand in a text get their own ids.
    """
    rows, kind = _packed(docs, "text")
    return rows.mapInArrow(_encode_texts(model), f"row {kind}, ids array<int>")


def decode(tokens: DataFrame, model: str) -> DataFrame:
    """Each row of ``tokens`` (as the struct ``row``) with the text of its ids; null ids give a null text."""
    rows, kind = _packed(tokens, "ids")
    return rows.mapInArrow(_decode_ids(model), f"row {kind}, text string")


def digests(docs: DataFrame, model: str) -> DataFrame:
    """Each row of ``docs`` with n_tokens and SHA-256 digests of its ids and of the text decoded from them."""
    rows, kind = _packed(docs, "text")
    return rows.mapInArrow(_digest_texts(model), f"row {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return digests(docs, model_text()).select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
