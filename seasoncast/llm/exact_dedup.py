"""Exact deduplication by an exchange of compressed fingerprints.

Most texts occur once, so most need not move. Each partition sends the short fingerprints of its
texts, sorted and Golomb-coded, to the owners of their ranges; a fingerprint costs little more
than the logarithm of the number of partitions in bits. An owner answers each partition with a
bitmap of the fingerprints that others sent too. Only texts with such a fingerprint are shuffled,
and their bytes decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasoncast.llm.tables import SPACES, small_or_shuffled
from seasoncast.session import cut_lineage

SENDER_ROWS = 5_000_000
OWNER_ROWS = 2_000_000
SPARE_BITS = 8


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), SPACES, " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal up to runs of white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest doc_id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Null and empty texts
    are equal. Rows that repeat the smallest doc_id are all kept. In a group without any
    doc_id, ``keep_id`` is null and all rows are kept.
    """
    docs = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    prints = cut_lineage(docs.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.xxhash64("text").alias("print")))
    rows = max(1, prints.count())
    bits = min(62, rows.bit_length() + SPARE_BITS)
    suspects = cut_lineage(_suspects(prints, rows, bits))
    groups = (docs.withColumn("short", _short(F.xxhash64("text"), bits))
              .join(small_or_shuffled(suspects), "short", "left_semi").groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    single = F.col("group_size").isNull()
    keep_id = F.when(single, F.col("doc_id")).otherwise(F.col("keep_id"))
    return prints.join(groups, "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def _short(print_: Column, bits: int) -> Column:
    return F.shiftrightunsigned(print_, 64 - bits)


def _suspects(prints: DataFrame, rows: int, bits: int) -> DataFrame:
    """The short fingerprints that occur more than once."""
    owners = -(-rows // OWNER_ROWS)
    partitions = max(prints.sparkSession.sparkContext.defaultParallelism, -(-rows // SENDER_ROWS))
    messages = cut_lineage(prints.select(_short(F.col("print"), bits).alias("short")).coalesce(partitions)
                           .mapInPandas(lambda batches: _send(batches, bits, owners), "sender int, owner int, coded binary, repeated binary"))
    answers = messages.groupBy("owner").applyInPandas(_answer, "sender int, owner int, bitmap binary")
    return messages.join(answers, ["sender", "owner"]).select("owner", "coded", "bitmap").mapInPandas(
        lambda batches: _marked(batches, bits, owners), "short long").distinct()


def golomb_encode(values: np.ndarray) -> bytes:
    """Code sorted distinct non-negative integers by their gaps, in Golomb codes with a power of two.

    The unary quotients and the binary remainders form two streams behind a header of the count,
    the remainder's bits and the length of the first stream.
    """
    gaps = np.diff(values.astype(np.int64), prepend=0)
    width = max(0, int(values[-1] // len(values)).bit_length() - 1) if len(values) else 0
    ends = np.cumsum(gaps >> width) + np.arange(len(gaps))
    unary = np.zeros(int(ends[-1]) + 1 if len(gaps) else 0, bool)
    unary[ends] = True
    low = (gaps[:, None] >> np.arange(width)) & 1
    first = np.packbits(unary).tobytes()
    return np.array([len(values), width, len(first)], np.int64).tobytes() + first + np.packbits(low.astype(bool)).tobytes()


def golomb_decode(coded: bytes) -> np.ndarray:
    """The integers that ``golomb_encode`` coded."""
    count, width, size = np.frombuffer(coded, np.int64, 3)
    unary = np.unpackbits(np.frombuffer(coded, np.uint8, size, 24))
    high = np.diff(np.flatnonzero(unary)[:count], prepend=-1) - 1
    low = np.unpackbits(np.frombuffer(coded, np.uint8, offset=24 + size), count=int(count * width)).reshape(count, width)
    return np.cumsum((high << width) + (low.astype(np.int64) << np.arange(width)).sum(axis=1))


def _owner_range(bits: int, owners: int) -> int:
    return -(-(1 << bits) // owners)


def _send(batches: Iterator[pd.DataFrame], bits: int, owners: int) -> Iterator[pd.DataFrame]:
    """One message for each owner: the partition's distinct fingerprints, and a bit for each that it has twice."""
    values, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *(b["short"].to_numpy() for b in batches)]), return_counts=True)
    step = _owner_range(bits, owners)
    for owner in range(owners):
        start, stop = np.searchsorted(values, [owner * step, (owner + 1) * step])
        if start < stop:
            yield pd.DataFrame({
                "sender": [TaskContext.get().partitionId()], "owner": [owner],
                "coded": [golomb_encode(values[start:stop] - owner * step)],
                "repeated": [np.packbits(counts[start:stop] > 1).tobytes()]})


def _answer(messages: pd.DataFrame) -> pd.DataFrame:
    """For each sender a bitmap of its fingerprints that any partition repeats or two partitions sent."""
    received = [golomb_decode(x) for x in messages["coded"]]
    repeated = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(v)) for x, v in zip(messages["repeated"], received, strict=True)]
    values, code = np.unique(np.concatenate(received), return_inverse=True)
    seen = np.bincount(code, weights=1 + np.concatenate(repeated), minlength=len(values)) > 1
    cuts = np.cumsum([len(v) for v in received])[:-1]
    return messages[["sender", "owner"]].assign(bitmap=[np.packbits(x).tobytes() for x in np.split(seen[code], cuts)])


def _marked(batches: Iterator[pd.DataFrame], bits: int, owners: int) -> Iterator[pd.DataFrame]:
    """What the bitmaps mark, decoded from the messages they answer."""
    for batch in batches:
        for owner, coded, bitmap in zip(batch["owner"], batch["coded"], batch["bitmap"], strict=True):
            values = golomb_decode(coded)
            marked = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(values)).astype(bool)
            yield pd.DataFrame({"short": values[marked] + owner * _owner_range(bits, owners)})
