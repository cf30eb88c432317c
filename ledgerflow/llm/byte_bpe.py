"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import functools
import os

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import byte_strings, record_batch
from ledgerflow.sources.tables import read_table

# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
LONG_TEXT = 100_000     # characters given to the tokenizer at once
SENT_TOKENS = 500_000   # tokens held before rows leave the task

# No match of the pattern holds a non-space before a space, so a text may be cut there.
SAFE_CUT = regex.compile(r"(?<=\S)(?=\s)")


@functools.cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def encode(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text of any length.

    A long text is cut at safe boundaries. A stretch without one, such as a million spaces, would
    exhaust the tokenizer's own splitter, so its matches are found here and encoded one by one.
    """
    ids: list[int] = []
    start = 0
    while start < len(text):
        end = start + LONG_TEXT
        if end < len(text):
            cut = SAFE_CUT.search(text, end)
            end = cut.start() if cut else len(text)
        if end - start <= 2 * LONG_TEXT:
            ids += tokenizer.encode_ordinary(text[start:end])
        else:
            for match in regex.finditer(PATTERN, text[start:end]):
                ids += tokenizer._encode_single_piece(match[0])
        start = end
    return ids


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row: the token ids of the whole text and the bytes they stand for.

    A null or empty text has no ids and decodes to no bytes; repeated rows are encoded each. The rank file
    travels with the tasks: it has a fixed size and may lie where only the submitting machine reads it.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encoded(batches):
        tokenizer = encoding(ranks.value)
        types = {"doc_id": pa.int64(), "ids": pa.list_(pa.int32()), "decoded": pa.binary()}
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), byte_strings(batch["text"])):
                ids = encode(tokenizer, text.decode("utf-8", "replace"))
                rows.append((doc_id, ids, tokenizer.decode_bytes(ids)))
                held += len(ids)
                if held > SENT_TOKENS:
                    yield record_batch(rows, types)
                    rows, held = [], 0
        yield record_batch(rows, types)

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id bigint, ids array<int>, decoded binary")


def token_digests(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Count and fingerprint the tokens of every document, and fingerprint the text decoded from them."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), rank_file)
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
