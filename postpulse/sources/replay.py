"""A topic kept in Parquet files, which streams replay by offset.

``append_records`` writes records in the order of their arrival, so that every
file holds one stretch of time, and notes which offsets each file has.  The
``replay`` stream source reads such a folder with an offset for each topic
partition, as a message broker would: from the earliest or the latest record
or from planned offsets, and some records at a time.  Records of a batch never
arrived before those of the batches before it.

The folder must be on storage that Spark and Arrow can both open, such as a
shared mount or a distributed file system.  Batches come with a
``processingTime`` trigger; ``availableNow`` would take all records at once.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

#: Columns that name a partition, and those that give a record's offset and arrival.
TOPIC_KEYS = ("topic", "partition")


def append_records(
    records: DataFrame, path: str, files: int | None = None,
    keys: tuple[str, ...] = TOPIC_KEYS, offset: str = "offset", arrival: str = "timestamp",
) -> None:
    """Add ``records`` to the topic at ``path``; they must have arrived after those that it holds.

    Records are cut into ``files`` stretches of time (by default as many as
    the session shuffles to).  A record is known by ``keys`` and ``offset``.
    """
    order = [arrival, *keys, offset]
    ranged = records.repartitionByRange(files, *order) if files else records.repartitionByRange(*order)
    part = f"{path}/data/{uuid.uuid4().hex}"
    ranged.sortWithinPartitions(*order).write.parquet(part)
    name = F.concat_ws("/", *[F.col(k).cast("string") for k in keys])
    written = records.sparkSession.read.schema(records.schema).parquet(part)
    written.groupBy(F.col("_metadata.file_path").alias("file"), name.alias("partition")).agg(
        F.min(arrival).alias("arrived"), F.min(offset).alias("first"), F.max(offset).alias("last"), F.count(F.lit(1)).alias("records")
    ).coalesce(1).write.mode("append").parquet(f"{path}/index")


def read_topic(spark: SparkSession, path: str, schema, starting: str | dict = "earliest", batch_records: int | None = None,
               keys: tuple[str, ...] = TOPIC_KEYS, offset: str = "offset") -> DataFrame:
    """The topic at ``path`` as a stream, about ``batch_records`` records at a time.

    ``starting`` is ``earliest``, ``latest`` or the first offset to read of each
    partition, named like ``topic/0``; partitions it leaves out are read whole.
    """
    format_name = f"replay_{uuid.uuid4().hex}"

    class OwnSource(ReplaySource):
        """A source under a name of its own shares no settings with other streams of the session."""

        @classmethod
        def name(cls) -> str:
            return format_name

    spark.dataSource.register(OwnSource)
    options = {"path": path, "starting": starting if isinstance(starting, str) else json.dumps(starting),
               "keys": json.dumps(keys), "offset": offset}
    if batch_records:
        options["batch_records"] = str(batch_records)
    return spark.readStream.format(format_name).schema(schema).options(**options).load()


def stored_records(spark: SparkSession, path: str, schema) -> DataFrame:
    """All records of the topic, as a batch table."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{path}/data")


def _open(path: str) -> ds.Dataset:
    system, inside = pafs.FileSystem.from_uri(path) if ":/" in path else (pafs.LocalFileSystem(), path)
    return ds.dataset(inside, filesystem=system, format="parquet")


@dataclass
class Stretch(InputPartition):
    """One file, and the offsets to read of each partition in it: from the first up to the second."""

    file: str
    offsets: dict[str, tuple[int, int]]


class ReplayReader(DataSourceStreamReader):
    def __init__(self, schema, options):
        self.schema, self.path = schema, options["path"]
        self.starting, self.limit = options["starting"], int(options.get("batch_records", 1 << 62))
        self.keys, self.offset = json.loads(options["keys"]), options["offset"]
        self.position: dict[str, int] | None = None

    def files(self) -> list[tuple[str, list[dict]]]:
        """Each file with its partitions' offsets, in order of arrival."""
        found: dict[str, list[dict]] = {}
        for row in sorted(_open(f"{self.path}/index").to_table().to_pylist(), key=lambda r: (r["arrived"], r["file"])):
            found.setdefault(row["file"], []).append(row)
        return list(found.items())

    def initialOffset(self) -> dict:
        if self.starting == "earliest":
            return {}
        if self.starting == "latest":
            return self.after({}, 1 << 62)
        return json.loads(self.starting)

    def after(self, position: dict, limit: int) -> dict:
        """The offsets after the next whole files that hold ``limit`` records or more."""
        position, taken = dict(position), 0
        for _, rows in self.files():
            left = [r for r in rows if r["last"] >= position.get(r["partition"], 0)]
            if taken >= limit:
                break
            taken += sum(r["records"] for r in left)
            position.update((r["partition"], r["last"] + 1) for r in left)
        return position

    def latestOffset(self) -> dict:
        if self.position is None:
            self.position = self.initialOffset()
        self.position = self.after(self.position, self.limit)
        return self.position

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        # A restarted query first plans the last batch of its checkpoint.
        if self.position is None:
            self.position = end
        found = []
        for file, rows in self.files():
            offsets = {r["partition"]: (start.get(r["partition"], 0), end.get(r["partition"], 0)) for r in rows}
            offsets = {r["partition"]: o for r in rows if r["first"] < (o := offsets[r["partition"]])[1] and r["last"] >= o[0]}
            if offsets:
                found.append(Stretch(file, offsets))
        return found

    def read(self, partition: Stretch):
        wanted = to_arrow_schema(self.schema)
        for batch in _open(partition.file).to_batches(batch_size=10_000):
            table = pa.Table.from_batches([batch])
            name = pc.binary_join_element_wise(*[table[k].cast(pa.string()) for k in self.keys], "/")
            keep = pa.array([False] * len(table)) if len(table) else pa.array([], pa.bool_())
            for key, (first, end) in partition.offsets.items():
                offset = table[self.offset]
                keep = pc.or_(keep, pc.and_(pc.equal(name, key), pc.and_(pc.greater_equal(offset, first), pc.less(offset, end))))
            yield from table.filter(keep).select(wanted.names).cast(wanted).to_batches()


class ReplaySource(DataSource):
    """Spark's stream source ``replay``; see :func:`read_topic`."""

    @classmethod
    def name(cls) -> str:
        return "replay"

    def streamReader(self, schema) -> ReplayReader:
        return ReplayReader(schema, dict(self.options))
