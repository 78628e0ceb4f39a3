"""Helpers shared by the text operators: reading tables, adding result columns, sampling, stored steps."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Hash values that stand for one row in the fractions of `hash_sample`.
_SLOTS = 1 << 30
#: Bytes of text that a task turns into Python strings at once; a longer text is turned whole.
PART_BYTES = 1 << 22


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(frame: DataFrame, wish: str) -> str:
    """`wish`, lengthened until no column of the frame has that name in any case."""
    taken = {name.lower() for name in frame.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def add_columns(frame: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """The frame with these columns at its end; columns of the same name, in any case, give way."""
    taken = {name.lower() for name in columns}
    kept = [F.col(f"`{name}`") for name in frame.columns if name.lower() not in taken]
    return frame.select(*kept, *[column.alias(name) for name, column in columns.items()])


def text_parts(texts: pa.Array, size: int = PART_BYTES) -> Iterator[list[str | None]]:
    """An Arrow column of texts as consecutive lists of about `size` bytes, so that a batch is never held twice as a whole."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    bounds = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1
    for start, end in itertools.pairwise([0, *bounds.tolist(), len(texts)]):
        yield texts.slice(start, end - start).to_pylist()


def annotate(frame: DataFrame, column: str, schema: str, start: Callable[[], Callable[[list], list]]) -> DataFrame:
    """Add the fields of `schema`, computed from one text column in Arrow batches.

    `start` runs once per task and returns a function from a list of texts
    (None where missing) to a list of tuples.  Other columns stay in the JVM.
    """
    fields = StructType.fromDDL(schema)
    types = to_arrow_type(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = start()
        for batch in batches:
            parts = []
            for texts in text_parts(batch):
                columns = zip(*work(texts), strict=True) if texts else [[] for _ in types]
                parts.append(pa.StructArray.from_arrays([pa.array(own, kind.type) for own, kind in zip(columns, types, strict=True)], fields=list(types)))
            yield pa.concat_arrays(parts)
        pa.default_memory_pool().release_unused()  # workers outlive their tasks

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    held = free_name(frame, "annotation")
    found = frame.withColumn(held, F.arrow_udf(run, fields)(F.col(column)))
    return add_columns(found, {name: F.col(f"{held}.{name}") for name in fields.fieldNames()}).drop(held)


def hash_sample(frame: DataFrame, key: str, rows: int, total: int | None = None) -> DataFrame:
    """About `rows` rows, or all if there are fewer, chosen by the hash of their key; the same on every run."""
    total = frame.count() if total is None else total
    if total <= rows:
        return frame
    return frame.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_SLOTS)) < int(_SLOTS * rows / total))


def held_out(key: str) -> Column:
    """Whether a row belongs to the fifth that models never learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def stored(frame: DataFrame) -> DataFrame:
    """The frame written to the session's checkpoint folder and read back.

    The copy survives lost executors and is computed once, however often it is read.
    """
    spark = frame.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if folder is None:
        if context.getCheckpointDir() is None:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            context.setCheckpointDir(tempfile.mkdtemp(prefix="railyard-llm-"))
        folder = context.getCheckpointDir()
    path = f"{folder}/llm-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
