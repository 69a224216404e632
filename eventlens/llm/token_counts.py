"""Token counts of a byte-level BPE tokenizer, with a shortcut for words that are one token.

Before any text is read, every string of the vocabulary is encoded alone; those that come back as
the one token they stand for are *whole tokens*. A text is then cut into pre-tokens, whole tokens
are counted by lookup, and only the other pre-tokens go through the merges. Where every space
starts a pre-token, which is nearly always, the sum for a word is kept in a bounded cache.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

LIMIT = 512
CACHED = 500_000
# How byte-level BPE cuts text before it merges.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters whose class is the same in every version of Unicode. Texts with others are encoded
# whole, as the tokenizer's own tables may class a new letter differently.
SETTLED = regex.compile(r"[\t\n\r\x20-\x7E¡-ȳΑ-ΡΣ-ώА-я‐-‧ぁ-ゖァ-ヺ一-龥]*+")
WIDE_SPACE = regex.compile(r" \s")


def merge_ranks(model: dict) -> dict[bytes, int]:
    """Byte strings of a byte-level BPE model in the order in which they are merged."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    # the model writes bytes as printable characters: plain ones as themselves, others from 256 up
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    return {bytes(byte[c] for c in text): i for i, text in enumerate([*byte, *merged])}


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Strings of the vocabulary that encode alone as exactly their one token."""
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    codes = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [text for i, text, code in zip(ids, texts, codes, strict=True) if code.ids == [i]]


class TokenCounter:
    """Counts tokens as ``tokenizer.encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, definition: str, whole: list[str]) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole = frozenset(whole)
        self.words: dict[str, int] = {}
        parts = json.loads(definition)
        special = [regex.escape(t["content"]) for t in parts["added_tokens"]]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.merges = tiktoken.Encoding("merges", pat_str=r"(?s).+", mergeable_ranks=merge_ranks(parts["model"]), special_tokens={})

    def cut(self, text: str) -> int:
        """Tokens of a text without special tokens, pre-token by pre-token."""
        return sum(1 if piece in self.whole else len(self.merges.encode_ordinary(piece)) for piece in PRE_TOKEN.findall(text))

    def count(self, text: str) -> int:
        if not SETTLED.fullmatch(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            if WIDE_SPACE.search(part):
                total += self.cut(part)
                continue
            first, *words = part.split(" ")
            if len(self.words) > CACHED:
                self.words.clear()
            known = self.words
            for word in words:
                if word not in known:
                    known[word] = self.cut(" " + word)
            total += self.cut(first) + sum(map(known.__getitem__, words))
        return total


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row of ``docs``
    (``doc_id``, ``text``); a null text is empty. ``tokenizer_file`` is the JSON definition of a
    byte-level BPE tokenizer without normaliser, read here and sent to the tasks."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    whole = whole_tokens(Tokenizer.from_str(definition))
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = TokenCounter(*shared.value)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            counts = pa.array([counter.count(text.as_py()) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), counts, pc.greater(counts, limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table; the tokenizer lies in ``$TOKENIZER_DIR``."""
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
