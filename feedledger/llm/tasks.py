"""Helpers for running vectorised Python on executors over size-bounded slices of text."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedledger.llm.columns import expand_struct, text_or_empty
from feedledger.session import new_scratch_path
from feedledger.sinks.locations import Folder

# Working memory is tens of times the slice size, regardless of Spark's Arrow batch size.
SLICE_BYTES = 2**21

# The Python worker and its JVM each buffer several batches, so use a much smaller batch size than Spark's default.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23

Columns = Mapping[str, np.ndarray | pa.Array | list]

_PACKAGE = Path(__file__).parents[1]
_shipped_applications = WeakSet()


def add_batch_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    output_ddl: str,
    input_col: Column | None = None,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by applying ``func`` to slices of one input column.

    ``input_col`` defaults to the UTF-8 bytes of ``text``. No other column leaves the JVM.
    """
    _prepare(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in slice_by_size(values):
                yield _to_record_batch(
                    func(values[chunk]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    batch_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    return expand_struct(
        df, batch_udf(text_bytes() if input_col is None else input_col), schema.names
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, returning rows with the schema ``output_ddl``."""
    _prepare(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def text_bytes() -> Column:
    """Return ``text`` as valid UTF-8 bytes. Spark does not guarantee that strings read from files are valid."""
    return F.make_valid_utf8(text_or_empty()).cast("binary")


def slice_by_size(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice an array of texts or lists into chunks of about ``target_size`` bytes or elements, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy()
    return equal_key_slices((np.cumsum(lengths) - lengths) // target_size)


def equal_key_slices(keys: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal ``keys``."""
    boundaries = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries, len(keys)])
        if end > start
    )


def split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever the integer column ``key_col`` changes, yielding ``(key, sub_batch)`` pairs."""
    for batch in batches:
        keys = batch[key_col].to_numpy()
        for run in equal_key_slices(keys):
            yield int(keys[run.start]), batch[run]


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def _prepare(spark: SparkSession) -> None:
    """Set the Arrow batch size unless the caller already has, and ship the package to the executors.

    The setting must remain on the session because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed there."""
    sc = spark.sparkContext
    if sc in _shipped_applications or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "code"))
    archive_name = f"{_PACKAGE.name}-tasks.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    sc.addPyFile(folder / archive_name)
    _shipped_applications.add(sc)
