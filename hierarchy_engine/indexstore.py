"""Built tables kept in the shared folder and reused by later jobs over the same sources.

Parsing the source lines and building an index are the expensive steps; the
answers of many jobs depend only on their results. Each entry is keyed by a
fingerprint of the source files it was derived from (path, size and
modification time of every file), so changed sources never meet a stale
entry. An entry is a set of Parquet tables plus a small JSON record, written
last, that names them. A build that fails with a known error records the
error, and later jobs fail the same way without rebuilding.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hierarchy_engine.workspace import ROOT_NAME, shared_root

# Part of every entry's name; raised whenever stored tables change meaning,
# so entries written by an older version are never reused.
STORE_FORMAT = 4


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def source_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Digest of the files below ``paths``: names, sizes and modification times."""
    parts = []
    for path in paths:
        fs, hpath = _fs(spark, path)
        if not fs.exists(hpath):
            parts.append(f"{path}:missing")
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            parts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    parts.sort()
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:24]


class IndexStore:
    """Named entries of stored tables under ``<shared folder>/hierarchy_engine/indexes``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{shared_root(spark)}/{ROOT_NAME}/indexes"

    def _record_path(self, kind: str, key: str) -> str:
        return f"{self.root}/{kind}-v{STORE_FORMAT}-{key}.json"

    def _read_record(self, kind: str, key: str) -> dict | None:
        fs, hpath = _fs(self.spark, self._record_path(kind, key))
        if not fs.exists(hpath):
            return None
        stream = fs.open(hpath)
        try:
            return json.loads(str(stream.readUTF()))
        finally:
            stream.close()

    def _write_record(self, kind: str, key: str, record: dict) -> bool:
        fs, hpath = _fs(self.spark, self._record_path(kind, key))
        if fs.exists(hpath):
            return False
        stream = fs.create(hpath, False)
        try:
            stream.writeUTF(json.dumps(record))
        finally:
            stream.close()
        return True

    def load(self, kind: str, key: str) -> tuple[dict[str, DataFrame], dict] | None:
        """Stored tables and metadata of an entry, or None; re-raises a recorded build error."""
        record = self._read_record(kind, key)
        if record is None:
            return None
        if "error" in record:
            raise _rebuild_error(record["error"])
        tables = {name: self.spark.read.parquet(path) for name, path in record["tables"].items()}
        return tables, record.get("meta", {})

    def get_or_build(
        self,
        kind: str,
        key: str,
        build: Callable[[], tuple[dict[str, DataFrame], dict]],
        remembered_errors: tuple[type[Exception], ...] = (),
    ) -> tuple[dict[str, DataFrame], dict]:
        """Load the entry, or build it, store its tables and record them."""
        found = self.load(kind, key)
        if found is not None:
            return found
        try:
            tables, meta = build()
        except remembered_errors as err:
            self._write_record(kind, key, {"error": {"type": type(err).__name__, "message": str(err)}})
            raise
        attempt = f"{self.root}/{kind}-v{STORE_FORMAT}-{key}-{uuid.uuid4().hex[:12]}"
        paths = {}
        for name, df in tables.items():
            paths[name] = f"{attempt}/{name}"
            df.write.mode("errorifexists").parquet(paths[name])
        if not self._write_record(kind, key, {"tables": paths, "meta": meta}):
            found = self.load(kind, key)
            if found is not None:
                return found
        return {name: self.spark.read.parquet(path) for name, path in paths.items()}, meta


def _rebuild_error(error: dict) -> Exception:
    from hierarchy_engine.operators.encoding import EncodingError

    known = {"EncodingError": EncodingError}
    return known.get(error.get("type"), RuntimeError)(error.get("message", "stored build failed"))
