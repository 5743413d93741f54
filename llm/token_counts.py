"""Token counts for a tokenizer that drops white space, with most tokens counted but never merged.

Each string of the vocabulary that ends a word is put to the proof once, before
the job starts: does it, standing alone, come out as one token?  A piece of text
equal to a proven string is one token.  Only the other pieces are merged, each
distinct one once for each table that a task keeps.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fixturelake.sources.tables import read_table

from llm.bpe import byte_symbols, model_text
from llm.common import text_blocks

MODEL_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
TABLE_PIECES = 1_000_000
# Letters whose class, lower case and composed form are the same in every Unicode version.
_LETTERS = "a-zA-ZÀ-ÖØ-öø-įı-ſ"
_PLAIN = re.compile(f"[\x00-\x7f{_LETTERS}]*")
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^ \t\n\v\f\r{_LETTERS}0-9]+")
_WORDS = re.compile("[^ \t\n\v\f\r]+")


def load(model: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(model: str) -> list[str]:
    """The vocabulary strings that are one token wherever they stand as a piece of their own."""
    tokenizer, symbols = load(model), byte_symbols()
    words = [w.removesuffix(WORD_END) for w in tokenizer.get_vocab(with_added_tokens=False) if w.endswith(WORD_END)]
    texts = []
    for word in words:
        try:
            texts.append(bytes(symbols[c] for c in word).decode())
        except UnicodeDecodeError:
            continue  # part of a character
    # one that isn't its own normal form, or is cut into pieces, says nothing about itself
    texts = [t for t in texts if _PIECES.fullmatch(t) and tokenizer.normalizer.normalize_str(t) == t]
    return [t for t, e in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)) if len(e) == 1]


class Counter:
    """Token counts by piece of text: the proven ones from the start, others as they are met."""

    def __init__(self, model: str, whole: tuple[str, ...]) -> None:
        self.tokenizer = load(model)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.whole = dict.fromkeys(whole, 1)
        self.merged = dict(self.whole)

    def _merge(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def pieces(self, text: str) -> list[str]:
        """Parts of a text whose token counts add up to its own."""
        if self.special.search(text):
            return [text]
        if _PLAIN.fullmatch(text):
            return _PIECES.findall(text.lower())
        # no token crosses white space, so only the words with rarer characters need the tokenizer's own rules
        words = _WORDS.findall(text)
        plain = [bool(_PLAIN.fullmatch(w)) for w in words]
        return _PIECES.findall(" ".join(w for w, p in zip(words, plain) if p).lower()) + [w for w, p in zip(words, plain) if not p]

    def count(self, texts: list[str]) -> list[int]:
        if len(self.merged) > TABLE_PIECES:
            self.merged = dict(self.whole)
        pieces = [self.pieces(t) for t in texts]
        new = list(set().union(*pieces) - self.merged.keys())
        self.merged.update(zip(new, self._merge(new)))
        return [sum(map(self.merged.__getitem__, p)) for p in pieces]


@lru_cache(2)
def _counter(model: str, whole: tuple[str, ...]) -> Counter:
    """One counter for each Python worker and tokenizer."""
    return Counter(model, whole)


def _count_texts(model: str, whole: tuple[str, ...]):
    def run(batches):
        counter = _counter(model, whole)
        for batch in batches:
            for first, _, offsets in text_blocks(batch.column("text")):
                rows = batch.slice(first, len(offsets) - 1)
                counts = counter.count([t or "" for t in rows.column("text").to_pylist()])
                yield pa.record_batch([rows.column("row"), pa.array(counts, pa.int64())], names=["row", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """Each row of ``docs`` (as the struct ``row``) with ``n_tokens`` of its whole text.

    ``model`` is the JSON of a tokenizer with word ends that lower-cases texts
    and drops white space.  Special tokens that stand in a text count as one
    each; none is added.  Null and empty texts have no tokens.  Rows are counted
    one by one, so repeated ones all come back; other columns don't matter.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_count_texts(model, tuple(whole_tokens(model))), f"row {kind}, n_tokens long")


def document_lengths(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context of ``limit`` holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    counted = count_tokens(docs, model_text(name=MODEL_FILE))
    return counted.select("row.doc_id", "row.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
