"""Base classes for streaming jobs, providing the file source, checkpointing and trigger."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fundloom.conventions import CUTOFF_DATE
from fundloom.schemas import INPUT_TABLES, MALFORMED_RECORD_COLUMN, Columns, ddl
from fundloom.sources.csv_files import read_csv_stream
from fundloom.sources.keyed_table import KeyedTable

# Limits the micro-batch size when processing a large backlog.
FILES_PER_BATCH = 1_000


class StreamJob(ABC):
    """A job that updates the table ``name`` under ``output`` from a stream of ``source`` rows.

    Checkpoints are stored in the same folder, so a restarted job resumes where it stopped. No job
    uses a watermark, so rows are never dropped for arriving late.
    """

    name: str
    source: str

    def __init__(self, spark: SparkSession, output: str, cut_off: date = CUTOFF_DATE):
        self.spark = spark
        self.output = output
        self.cut_off = cut_off
        self.path = f"{output}/{self.name}"

    def arrivals(
        self,
        input_path: str,
        file_format: str = "parquet",
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Read ``input_path`` as a file stream with the source's declared schema."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        columns = INPUT_TABLES[self.source]
        if file_format != "csv":
            return reader.load(input_path, file_format, ddl(columns))
        if self.source == "raw_transactions":
            columns = {**columns, MALFORMED_RECORD_COLUMN: "string"}
        return read_csv_stream(reader, input_path, columns)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` if given and using ``availableNow`` if not."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(stream_df).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.output}/checkpoints/{self.name}")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the output table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the input stream and configure its sink."""


class UpsertJob(StreamJob):
    """A streaming job whose table has one row per key.

    Each batch upserts complete rows rather than increments, so replaying a batch after a restart
    is idempotent and never double-counts.
    """

    columns: Columns
    keys: Sequence[str]

    @property
    def table(self) -> KeyedTable:
        """The target table for upserts."""
        return KeyedTable(self.spark, self.path, self.columns, self.keys)

    def read(self) -> DataFrame:
        return self.table.read()

    def _upserting(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Build a writer that upserts the aggregate rows updated by each micro-batch."""
        writer = aggregated_df.writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, _batch_id: self.table.upsert(batch_df)
        )
