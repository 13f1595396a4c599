"""Run NumPy code inside Spark tasks, on small batches of text to bound memory usage."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopsignals.plans.scratch import get_shared_folder
from shopsignals.sources.filesystem import TemporaryFolder

Columns = Mapping[str, Any]

# Small enough that the arrays derived from one batch fit in the CPU cache.
TEXT_BATCH_BYTES = 1 << 20

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def clean_text(text_col: str = "text") -> Column:
    """Coerce the column to valid UTF-8 and replace nulls with empty strings."""
    return make_valid_utf8(coalesce(col(text_col), lit(""))).alias(text_col)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text_col: str = "text",
    piece_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Map ``func`` over ``df`` in small Arrow batches, never splitting a text across batches."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in pieces(batch[text_col], piece_bytes):
                yield to_batch(func(batch[row_slice]), output_schema)

    ship_package(df.sparkSession)
    return df.withColumn(text_col, clean_text(text_col)).mapInArrow(map_batches, schema)


def with_text_columns(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *extra_cols: Column,
    piece_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Add or replace the columns that ``func`` derives from ``text`` and ``extra_cols``.

    The other columns of ``docs`` never leave the JVM, and nothing is shuffled.
    """
    output_schema = arrow_schema(schema)

    def compute_columns(*inputs: pa.Array) -> pa.Array:
        results = [
            to_batch(
                func(*(values[row_slice] for values in inputs)), output_schema
            ).to_struct_array()
            for row_slice in pieces(inputs[0], piece_bytes)
        ]
        return (
            pa.concat_arrays(results)
            if results
            else pa.array([], pa.struct(output_schema))
        )

    ship_package(docs.sparkSession)
    struct_col = arrow_udf(compute_columns, StructType.fromDDL(schema))(
        clean_text(), *extra_cols
    )
    return docs.withColumns({name: struct_col[name] for name in output_schema.names})


def pieces(texts: pa.Array, piece_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of ``texts``, each at most ``piece_bytes`` plus one text long."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    batch_ids = (np.cumsum(sizes) - sizes) // piece_bytes
    offsets = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, offsets, offsets[1:])


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with exactly ``schema`` from lists, NumPy arrays or Arrow arrays."""
    return pa.RecordBatch.from_pydict(
        {name: columns[name] for name in schema.names}, schema
    )


def to_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table with exactly ``schema``, for returning from a grouped map function."""
    return pa.Table.from_batches([to_batch(columns, schema)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets of an Arrow list array."""
    lengths = pc.list_value_length(list_array).to_numpy()
    return pc.list_flatten(list_array).to_numpy(), np.append(0, np.cumsum(lengths))


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        # If the package isn't a directory, it came from an archive that Spark already distributes.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        temp_dir = TemporaryFolder(spark, get_shared_folder(spark))
        zip_name = f"{package_dir.name}-{sc.applicationId}.zip"
        temp_dir.publish_bytes(zip_name, _zip_package(package_dir))
        sc.addPyFile(f"{temp_dir.path}/{zip_name}")
        _shipped_app_ids.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    return buffer.getvalue()
