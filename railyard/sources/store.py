"""Where written tables live.

Jobs that must persist a layer (bronze, silver, dimensions, normalised
tables, audits) write Parquet under one root folder.  The root is read from
the session: ``railyard.table.root`` if set, else a ``railyard`` folder in
``spark.checkpoint.dir``, the shared folder a cluster names for durable
intermediate data.  Only a local-mode session with neither setting gets a
fresh temporary folder of its own.

Tables are grouped per input folder, so the same job over different inputs
never overwrites the other's tables.

Every write makes a new version in a folder of its own.  Once all files are
there, one empty file in the table's log names the version, and that single step
makes it the current one.  So a job that is killed half-way leaves the last
good table, and a reader never sees a mixture.  Older versions stay until the
owner of the folder removes them.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[str, str] = {}
#: Raise this when a change of the rules alters stored tables; they are then built anew.
RULES_VERSION = "2"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder on its file system."""
    hadoop_path, fs = _hadoop_fs(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def input_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Digest of the modification time and length of every file of the paths.

    Spark lists the files of a folder, so many files don't burden one machine."""
    entries = []
    for path in paths:
        hadoop_path, fs = _hadoop_fs(spark, path)
        status = fs.getFileStatus(hadoop_path)
        if status.isDirectory():
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            digest = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
            entries.append(f"{path}|{tuple(digest)}")
        else:
            entries.append(f"{path}|{status.getModificationTime()}|{status.getLen()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode("utf-8")).hexdigest()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (created locally only in local mode)."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="railyard-")
    spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app] + "/checkpoints")
    return _LOCAL_ROOTS[app] + "/checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; returns it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


class TableStore:
    """Parquet tables under ``<root>/<input digest>/<name>``, fully refreshed on write."""

    def __init__(self, spark: SparkSession, source: str, root: str | None = None):
        self.spark = spark
        base = root or spark.conf.get("railyard.table.root", None) or (checkpoint_root(spark) + "/railyard")
        digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
        self.root = f"{base.rstrip('/')}/{digest}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def entries(self, name: str) -> list[str]:
        """The log of a table or job, oldest entry first."""
        folder, fs = _hadoop_fs(self.spark, f"{self.path(name)}/_log")
        if not fs.exists(folder):
            return []
        return [file.split(".", 1)[1] for file in sorted(status.getPath().getName() for status in fs.listStatus(folder))]

    def log(self, name: str, entry: str) -> None:
        """Add an entry to a log.  It is the name of an empty file, so it is there as a whole or not at all."""
        number = len(self.entries(name))
        path, fs = _hadoop_fs(self.spark, f"{self.path(name)}/_log/{number:08d}.{entry}")
        fs.create(path, False).close()

    def write(self, df: DataFrame, name: str, version: str = "once") -> DataFrame:
        """Replace table ``name`` by ``df`` in one step and return the table read back.

        ``version`` tells ``derived`` what the rows were made from."""
        own = f"{version}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path(name)}/version={own}")
        self.log(name, own)
        return self._read_version(name, own)

    def _read_version(self, name: str, own: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(name)}/version={own}")

    def read(self, name: str) -> DataFrame:
        """The current version of a table."""
        written = self.entries(name)
        if not written:
            raise LookupError(f"table {name} was never written under {self.root}")
        return self._read_version(name, written[-1])

    def derived(self, name: str, build: Callable[[], DataFrame], version: str) -> DataFrame:
        """The table made from inputs of this version: the last one written, or a new one.

        Concurrent builders each write a table of their own; either is right."""
        for own in reversed(self.entries(name)):
            if own.startswith(f"{version}-"):
                path, fs = _hadoop_fs(self.spark, f"{self.path(name)}/version={own}")
                if fs.exists(path):
                    return self._read_version(name, own)
        return self.write(build(), name, version)


def input_version(spark: SparkSession, *inputs: str) -> str:
    """Version of what these rules make of the input files."""
    return hashlib.sha1((input_fingerprint(spark, inputs) + RULES_VERSION).encode()).hexdigest()[:16]
