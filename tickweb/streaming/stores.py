"""Keyed stores updated by micro-batches, safe under replay.

``VersionedStore`` keeps one full snapshot per batch id under ``<root>/version=<id>``; a
batch reads version ``id - 1`` and writes version ``id`` (overwriting it on replay), so a
replayed batch produces the same snapshot. It suits small keyed tables such as the latest
quote per symbol.

``MergeStore`` keeps what every batch adds in a folder of its own, written by as many tasks as the
batch has; a replayed batch replaces its folder. Reading merges the rows of each key. After every
sixteenth batch the last sixteen folders are merged into one, after every 256th the last sixteen of
those, and so on, so a reader opens few folders however long a stream has run.

``ChangeStore`` is a ``MergeStore`` of changed rows, of which the one of greatest priority counts.

``BucketStore`` deals keys to buckets. A batch rewrites only the buckets that it touches, and a list
of each bucket's newest folder makes up a version of the store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

SNAPSHOTS_KEPT = 3
FOLDERS_MERGED = 16


def _path(spark: SparkSession, path: str):
    """The file system of a path and the path in it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended."""
    files, found = _path(spark, f"{path}/_SUCCESS")
    return files.exists(found)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """What lies in a folder; nothing if it does not exist."""
    files, found = _path(spark, path)
    return [s.getPath().getName() for s in files.listStatus(found)] if files.exists(found) else []


def remove(spark: SparkSession, path: str) -> None:
    files, found = _path(spark, path)
    files.delete(found, True)


def keep_latest(df: DataFrame, keys: Sequence[str], priority: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``priority`` tuple (partial aggregation)."""
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*priority)).alias("__b"))
    return best.select(*keys, *[F.col("__b")[c].alias(c) for c in others])


class VersionedStore:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.made: set[int] = set()

    def version_path(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def read_version(self, spark: SparkSession, version: int) -> DataFrame | None:
        """The snapshot before the first batch is None; any other must be there."""
        if version < 0:
            return None
        if not is_written(spark, self.version_path(version)):
            raise FileNotFoundError(f"snapshot {version} of {self.root} is missing or incomplete")
        return spark.read.parquet(self.version_path(version))

    def write_version(self, df: DataFrame, version: int) -> None:
        """Write a snapshot. Of those written since this store was opened, only the last few are kept."""
        spark = df.sparkSession
        df.write.mode("overwrite").parquet(self.version_path(version))
        self.made.add(version)
        for old in [v for v in self.made if v <= version - SNAPSHOTS_KEPT]:
            remove(spark, self.version_path(old))
            self.made.remove(old)

    def latest(self, spark: SparkSession) -> DataFrame:
        """The newest complete snapshot; no other is opened."""
        names = folder_names(spark, self.root)
        versions = sorted((int(n.removeprefix("version=")) for n in names if n.startswith("version=")), reverse=True)
        newest = next((v for v in versions if is_written(spark, self.version_path(v))), None)
        if newest is None:
            raise FileNotFoundError(f"{self.root} holds no complete snapshot")
        return spark.read.parquet(self.version_path(newest))


class MergeStore:
    """Rows added batch by batch. ``merge`` turns any of them into one row per key, in the same columns.

    Merging must give the same whatever is merged first. Rows have a column ``batch``, the batch that added them.
    """

    def __init__(self, root: str, merge: Callable[[DataFrame], DataFrame], schema: StructType):
        self.root, self.merge, self.schema = root.rstrip("/"), merge, schema
        self.written = StructType([*schema.fields]).add("batch", LongType())
        self.made: set[str] = set()
        self.replaced: list[tuple[int, str]] = []

    def folder(self, first: int, last: int) -> str:
        return f"{self.root}/batches={first}-{last}"

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return self.merge(spark.read.schema(self.written).parquet(*folders)).select(*self.written.names)

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.mode("overwrite").parquet(folder)
        self.made.add(folder)

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch, then merge full sets of folders.

        Merged folders of this run are removed one batch later: until then the batch may be replayed.
        """
        spark = rows.sparkSession
        for _, old in [r for r in self.replaced if r[0] < batch_id]:
            remove(spark, old)
        self.replaced = [r for r in self.replaced if r[0] >= batch_id]
        self._write(rows.select(*self.schema.names).withColumn("batch", F.lit(batch_id).cast("long")), self.folder(batch_id, batch_id))
        size = FOLDERS_MERGED
        while (batch_id + 1) % size == 0:
            step, start = size // FOLDERS_MERGED, batch_id + 1 - size
            parts = [self.folder(a, a + step - 1) for a in range(start, batch_id + 1, step)]
            if not all(is_written(spark, part) for part in parts):   # a compacted store begins in the middle
                break
            self._write(self._rows(spark, parts), self.folder(start, batch_id))
            self.replaced += [(batch_id, part) for part in parts if part in self.made]
            self.made.difference_update(parts)
            size *= FOLDERS_MERGED

    def folders(self, spark: SparkSession) -> list[str]:
        """The fewest complete folders that cover all batches."""
        spans = [tuple(map(int, n.removeprefix("batches=").split("-"))) for n in folder_names(spark, self.root) if n.startswith("batches=")]
        found, end = [], -1
        for first, last in sorted(spans, key=lambda s: (s[0], -s[1])):
            if first > end and is_written(spark, self.folder(first, last)):
                found.append(self.folder(first, last))
                end = last
        return found

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged row of every key, as of the batches whose write has ended; none before the first."""
        folders = self.folders(spark)
        return self._rows(spark, folders).select(*self.schema.names) if folders else spark.createDataFrame([], self.schema)


class ChangeStore(MergeStore):
    def __init__(self, root: str, keys: Sequence[str], priority: Sequence[str], schema: StructType):
        self.keys, self.priority = list(keys), list(priority)
        super().__init__(root, lambda rows: keep_latest(rows, self.keys, self.priority), schema)

    def compact(self, spark: SparkSession, root: str, batch_id: int) -> ChangeStore:
        """A new store at ``root`` that begins with the current rows, as the changes of ``batch_id``."""
        if root.rstrip("/") == self.root:
            raise ValueError("a store is compacted into another folder")
        new = ChangeStore(root, self.keys, self.priority, self.schema)
        new.write_batch(self.read(spark), batch_id)
        return new


class BucketStore:
    """The latest row of every key, in ``buckets`` of keys."""

    def __init__(self, root: str, keys: Sequence[str], priority: Sequence[str], schema: StructType, buckets: int = 64):
        self.root, self.keys, self.priority, self.schema, self.buckets = root.rstrip("/"), list(keys), list(priority), schema, buckets
        self.lists = VersionedStore(f"{self.root}/lists")
        self.made: set[str] = set()
        self.replaced: list[tuple[int, str]] = []

    def folder(self, bucket: int, batch: int) -> str:
        return f"{self.root}/rows/batch={batch}/bucket={bucket}"

    def _read(self, spark: SparkSession, places: dict[int, int]) -> DataFrame:
        """The rows of some buckets, each from the batch that wrote it last."""
        if not places:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[self.folder(*place) for place in sorted(places.items())])

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch into the buckets of its keys and list the newest folder of every bucket.

        Folders are named by batch, so a replayed batch writes the same ones again, and one that breaks off leaves the
        last list as it was. Folders of this run go when no list that is kept names them.
        """
        spark = rows.sparkSession
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        before = self.lists.read_version(spark, batch_id - 1)
        places = {r.bucket: r.batch for r in before.collect()} if before is not None else {}
        touched = {r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()}
        old = self._read(spark, {b: batch for b, batch in places.items() if b in touched})
        merged = keep_latest(old.unionByName(rows.select(*self.schema.names)), self.keys, self.priority)
        merged.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/rows/batch={batch_id}")
        self.made |= {self.folder(b, batch_id) for b in touched}
        self.replaced += [(batch_id, self.folder(b, places[b])) for b in touched if b in places and self.folder(b, places[b]) in self.made]
        places |= dict.fromkeys(touched, batch_id)
        self.lists.write_version(spark.createDataFrame(list(places.items()), "bucket int, batch long").coalesce(1), batch_id)
        for _, path in [r for r in self.replaced if r[0] <= batch_id - SNAPSHOTS_KEPT]:
            remove(spark, path)
        self.replaced = [r for r in self.replaced if r[0] > batch_id - SNAPSHOTS_KEPT]

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, {r.bucket: r.batch for r in self.lists.latest(spark).collect()})
