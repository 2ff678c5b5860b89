"""Tokenised documents in compressed files, in ascending order of doc_id.

A file set is a Parquet folder whose rows are records: the doc_ids and token
counts of a run of documents, and their ids as one coded record (see
``id_coder``).  Records are numbered by partition and place, which follow the
order of doc_id.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from . import id_coder
from .pieces import encode_column
from .scratch import by_keys
from .textbytes import row_chunks, string_buffer

#: Text that is tokenised and coded together.
RECORD_BYTES = 24 << 20
#: Words whose ids each Python worker keeps.
KNOWN_WORDS = 1_000_000


class _Words:
    """A tokenizer of the tokenizers library that remembers words."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Ids as 32-bit numbers: bytes take a fraction of a list's memory and are joined at once.
        self.known: dict[str, bytes] = {}

    def encode_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update(zip(some, [array("i", e.ids).tobytes() for e in encoded], strict=True))
        found = [self.known[w] for w in words]
        return np.frombuffer(b"".join(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)) // 4


@lru_cache(maxsize=1)
def _words(definition: str) -> _Words:
    return _Words(definition)


def write_id_files(docs: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Tokenise every whole ``text`` and write ids, with ``end_id`` after each document, to ``path``.

    ``definition`` is a tokenizer that drops white space.  ``docs`` needs doc_id
    and text; null texts are empty, null doc_ids come first and rows that repeat
    a doc_id stay next to each other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        words, part, place = _words(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            offsets = string_buffer(batch.column("text"))[1]
            for lo, hi in row_chunks(offsets, RECORD_BYTES):
                ids, ends = encode_column(batch.column("text").slice(lo, hi - lo), words.encode_all)
                ids = np.insert(ids, ends[1:], end_id)
                lists = [pa.array([x], pa.list_(t)) for x, t in (
                    (batch.column("doc_id").slice(lo, hi - lo).to_pylist(), pa.int64()), (np.diff(ends) + 1, pa.int32())
                )]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([place], pa.int32()), pa.array([len(ids)], pa.int64()), *lists,
                     pa.array([id_coder.encode_ids(ids)], pa.binary())],
                    names=["part", "place", "n_ids", "doc_ids", "n_tokens", "record"],
                )
                place += 1

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "part int, place int, n_ids long, doc_ids array<long>, n_tokens array<int>, record binary"
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files at ``path``.

    ``ids`` holds 32-bit little-endian numbers, and ``start`` counts the ids of
    all documents before.  A damaged block fails the job.
    """
    files = spark.read.parquet(path)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = id_coder.decode_ids(row["record"])
                ends = np.concatenate([[0], np.cumsum(row["n_tokens"])]).astype(np.int64)
                for lo in range(0, len(ends) - 1, 2000):
                    own = ends[lo : lo + 2001]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row[c]] * (len(own) - 1), pa.int32()) for c in ("part", "place")]
                        + [pa.array(row["doc_ids"][lo : lo + 2000], pa.int64()), pa.array(own[:-1]), pa.array(np.diff(own)),
                           pa.array([ids[a:b].tobytes() for a, b in zip(own[:-1], own[1:], strict=True)], pa.binary())],
                        names=["part", "place", "doc_id", "inside", "n_tokens", "ids"],
                    )

    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "place", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    schema = "part int, place int, doc_id long, inside long, n_tokens long, ids binary"
    decoded = files.select("part", "place", "doc_ids", "n_tokens", "record").mapInArrow(run, schema)
    return by_keys(decoded, starts, ["part", "place"], "inner").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids"
    )
