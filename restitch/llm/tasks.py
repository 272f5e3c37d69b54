"""Run this package's Arrow functions on executors, processing text in size-bounded chunks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from restitch.functions.sql import quoted
from restitch.llm.arrays import slice_by_size
from restitch.storage.files import SharedPath
from restitch.storage.workspace import new_scratch_path

# A task's working memory is a small multiple of this value or of its longest text, whichever is larger.
CHUNK_BYTES = 4 * 2**20

Columns = Mapping[str, Any]

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def text_column(name: str = "text") -> Column:
    """Return the column as valid UTF-8, aliased to ``text``, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(quoted(name)), F.lit(""))).alias("text")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It may yield any number of column mappings for ``schema``."""
    _distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of about ``chunk_bytes`` of ``text`` to rows of ``schema``. ``text`` must not be null."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[chunk])
            for batch in batches
            for chunk in _chunk_slices(batch["text"], chunk_bytes)
        )

    return map_batches(df, process_chunks, schema)


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], Columns],
    schema: str,
    column: str = "text",
) -> dict[str, Column]:
    """Compute the columns of ``schema`` from the texts in ``column`` with one Arrow UDF. Other columns stay in the JVM.

    ``func`` is broadcast along with any model it references, so the model's size must be bounded.
    """
    _distribute_package(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_texts(texts: pa.Array) -> pa.Array:
        chunk_results = [
            broadcast_func.value(texts[chunk])
            for chunk in _chunk_slices(texts, CHUNK_BYTES)
        ]
        batches = [
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in chunk_results
        ]
        return pa.concat_batches(batches).to_struct_array()

    result = F.arrow_udf(process_texts, return_type)(text_column(column))
    return {name: result[name] for name in return_type.names}


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def _distribute_package(spark: SparkSession) -> None:
    """Distribute the package as a zip via shared storage so executors can import it without installing it."""
    if spark.sparkContext in _initialized_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(resources.files("restitch"), "restitch"):
            archive.writestr(name, source)
    zip_path = SharedPath(spark, new_scratch_path(spark, "package") + ".zip")
    zip_path.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())
    _initialized_contexts.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
