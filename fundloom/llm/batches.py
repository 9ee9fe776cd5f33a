"""Run NumPy code inside Spark tasks on chunks of rows with a bounded size in bytes."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from fundloom.llm.worker_memory import release_freed_memory

CHUNK_BYTES = 1 << 20
ARROW_BATCH_BYTES = 8 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTE_TYPES = pa.string(), pa.large_string(), pa.binary(), pa.large_binary()

Values = pa.Array | np.ndarray | list
Columns = Mapping[str, Values]


class _SelfContainedPickle:
    """Wrapper that unpickles as the wrapped value, even if the value's class is not importable."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors; each Python worker loads it once."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def iter_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slice a batch evenly into chunks of about ``chunk_bytes`` of text, never splitting a row."""
    row_sizes = np.full(batch.num_rows, 64)
    for column in batch.columns:
        if column.type in _BYTE_TYPES:
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    total_bytes = max(1, row_sizes.sum())
    chunk_ids = (
        (np.cumsum(row_sizes) - 1)
        * max(1, round(total_bytes / chunk_bytes))
        // total_bytes
    )
    _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, lengths)


def chunked_udf(
    func: Callable[..., Values | Columns],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each chunk, with one Arrow array per argument.

    ``func`` returns one value per row or, if ``return_type`` is a struct, a mapping of its fields.
    """
    _limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), [str(i) for i in range(len(columns))])
        results = [
            _to_arrow_array(func(*chunk.columns), arrow_type)
            for chunk in iter_chunks(batch, chunk_bytes)
        ]
        release_freed_memory()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark as nondeterministic so the optimizer does not duplicate the call in downstream filters.
    return F.arrow_udf(evaluate, spark_type).asNondeterministic()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to an iterator over each partition's chunks."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def evaluate(batches):
        chunks = (
            chunk for batch in batches for chunk in iter_chunks(batch, chunk_bytes)
        )
        yield from (_to_record_batch(columns, arrow_schema) for columns in func(chunks))
        release_freed_memory()

    return df.mapInArrow(evaluate, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk and return the resulting rows."""
    return map_partitions(df, lambda chunks: map(func, chunks), schema, chunk_bytes)


def map_rows(df: DataFrame, func: Callable[[dict], Columns], schema: str) -> DataFrame:
    """Flat-map ``func`` over the rows. Intended for rows that pack whole blocks of data."""

    def process_rows(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (func(row) for chunk in chunks for row in chunk.to_pylist())

    return map_partitions(df, process_rows, schema)


def map_shards(
    df: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``shard`` and apply ``func`` to each group. Each shard must fit in memory."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def evaluate(shard):
        result = pa.table(_to_record_batch(func(shard), arrow_schema))
        release_freed_memory()
        return result

    return df.groupBy("shard").applyInArrow(evaluate, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, since a worker holds several batches at a time."""
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > ARROW_BATCH_BYTES
    ):
        spark.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def _to_arrow_array(values: Values | Columns, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, Mapping):
        return _to_record_batch(values, pa.schema(list(arrow_type))).to_struct_array()
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [_to_arrow_array(columns[field.name], field.type) for field in schema]
    return pa.record_batch(arrays, schema=schema)
