"""Materialising a training order: token sequences at fixed places in binary shards.

Documents become token ids, each followed by an end id, and are cut into sequences of equal length; the
last one of a document is padded with end ids.  Sequences are numbered without gaps, and a keyed Feistel
permutation with cycle-walking gives each a global slot, so the training order is random, takes no memory
and follows from the key.  Range partitions hold the slots in order.  Every record has the same size, so a
reader finds slot s of a shard by multiplying, and resumes anywhere.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import staged
from .words import mix

SEQUENCE_TOKENS = 256
SEQUENCES_PER_SHARD = 65_536
KEY = 20_240
FEISTEL_ROUNDS = 4
#: How byte-level BPE vocabularies split text before merging; each piece is encoded on its own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts of these characters alone are cut faster by the standard library, into the same pieces.
LATIN = r"A-Za-zÀ-ÖØ-öø-ɏ"
LATIN_TEXT = rf"[\t\n\r -~{LATIN}]*"
LATIN_PIECES = rf" ?[{LATIN}]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\s{LATIN}0-9]+|\s+(?!\S)|\s+"
#: Encoded pieces that a task remembers before it starts afresh.
REMEMBERED = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of base-64 byte strings with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Encoder(dict):
    """Maps pieces of text to their token ids as little-endian 16-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex
        import tiktoken

        super().__init__()
        self.any_pieces, self.latin_pieces = regex.compile(PIECES).findall, re.compile(LATIN_PIECES).findall
        self.is_latin = re.compile(LATIN_TEXT).fullmatch
        self.encode = tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = np.array(self.encode(piece), "<u2").tobytes()
        return ids

    def pieces(self, text: str) -> list[str]:
        return (self.latin_pieces if self.is_latin(text) else self.any_pieces)(text)

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces(text)))


def _tokenizer(ranks, length: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _Encoder(ranks.value), np.array([len(ranks.value)], "<u2").tobytes()
        task, number, size = TaskContext.get().partitionId(), 0, 2 * length
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                own, first, tokens, payload = [], [], [], []
                for row, text in enumerate(part.column("text")):
                    ids = encoder.ids(text.as_py() or "") + end
                    for at in range(0, len(ids), size):
                        record = ids[at:at + size]
                        own.append(row)
                        first.append(at // 2)
                        tokens.append(len(record) // 2)
                        payload.append(record + end * ((size - len(record)) // 2))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(own, pa.int64())), pa.array(first, pa.int64()), pa.array(tokens, pa.int32()),
                     pa.array(payload, pa.binary()), pa.array(np.full(len(own), task, np.int32)), pa.array(np.arange(number, number + len(own)))],
                    names=["doc_id", "first_token", "n_tokens", "tokens", "task", "number"])
                number += len(own)

    return tokenize


def permute(index: np.ndarray, size: int, key: int = KEY) -> np.ndarray:
    """A keyed permutation of the numbers below ``size``.

    A Feistel network permutes the numbers below a power of four; one that lands at or above ``size`` goes
    through again until it is below, which keeps the mapping one to one.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) + np.uint64(key) * np.uint64(1 << 8))
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def slot_of(index: Column, size: int, key: int = KEY) -> Column:
    """The place in the training order of each sequence number."""

    @F.pandas_udf("long")
    def slots(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, key))

    return slots(index)


def training_order(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text",
                   length: int = SEQUENCE_TOKENS, per_shard: int = SEQUENCES_PER_SHARD, key: int = KEY) -> DataFrame:
    """All sequences in training order: slot, shard, offset in bytes, doc_id, first_token, n_tokens, tokens.

    ``ranks`` must have fewer than 65,536 tokens; the number after the last is the end id.  ``tokens`` holds
    ``length`` little-endian 16-bit ids.  A null or empty text is one sequence of end ids.
    """
    if len(ranks) >= 1 << 16:
        raise ValueError("token ids must fit 16 bits")
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    made = staged(texts.mapInArrow(_tokenizer(spark.sparkContext.broadcast(ranks), length),
                                   f"doc_id {kind}, first_token long, n_tokens int, tokens binary, task int, number long"), "sequences")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = staged(made.groupBy("task").agg(F.count(F.lit(1)).alias("n")).withColumn("shift", F.coalesce(F.sum("n").over(before), F.lit(0))), "tasks")
    size = tasks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    placed = made.join(F.broadcast(tasks.select("task", "shift")), "task").withColumn("slot", slot_of(F.col("number") + F.col("shift"), size, key))
    shard = F.floor(F.col("slot") / per_shard).cast("int")
    return placed.repartitionByRange("slot").sortWithinPartitions("slot").select(
        "slot", shard.alias("shard"), (F.pmod("slot", F.lit(per_shard)) * 2 * length).alias("offset"),
        "doc_id", "first_token", "n_tokens", "tokens")


def write_shards(sequences: DataFrame, folder: str) -> None:
    """Write sequences to ``folder``/shard-N.bin, each at its offset.

    The folder must be mounted on every executor.  Tasks write their own records in place, so a repeated
    task writes the same bytes again.
    """
    os.makedirs(folder, exist_ok=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, rows in batch.groupby("shard"):
                file = os.open(os.path.join(folder, f"shard-{shard:05d}.bin"), os.O_WRONLY | os.O_CREAT, 0o644)
                try:
                    for offset, tokens in zip(rows["offset"], rows["tokens"]):
                        os.pwrite(file, tokens, offset)
                finally:
                    os.close(file)
            yield pd.DataFrame({"written": [len(batch)]})

    sequences.select("shard", "offset", "tokens").mapInPandas(write, "written long").agg(F.sum("written")).collect()
