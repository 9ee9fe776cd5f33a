"""Parallel CSV record reader that handles any file size, line ending and quoting.

A record ends at LF, CRLF or CR outside quotes, and blank lines are skipped. Files are read line by
line, and records with quoted line breaks are reassembled. Spark's CSV parser then splits each
record into fields.
"""

import csv
import io
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fundloom.errors import MalformedFileError
from fundloom.functions.parsing import matches_fully
from fundloom.operators.frames import union_all, with_columns_no_pushdown
from fundloom.operators.sizing import broadcast_if_small
from fundloom.schemas import MALFORMED_RECORD_COLUMN, ddl
from fundloom.session import materialize, materialize_columns
from fundloom.sources.csv_quotes import closes_quotes, has_more_fields, opens_quotes

# Quotes inside quoted fields are escaped by doubling, and surrounding whitespace is preserved.
DIALECT = {
    "escape": '"',
    "columnNameOfCorruptRecord": MALFORMED_RECORD_COLUMN,
    # An empty field is always null. This sentinel prevents a quoted "" from becoming null too.
    "nullValue": "\0null\0",
}

_SPLIT = ["file", "split"]


def read_records(spark: SparkSession, path: str) -> dict[tuple[str, ...], DataFrame]:
    """Read the files at ``path`` into one DataFrame of raw records per distinct header.

    The columns are ``record`` and ``received_at``, the source file's modification time.
    Raises ``MalformedFileError`` on an unclosed quote.
    """
    line = F.col("value")
    is_header_candidate = (F.col("_metadata.file_block_start") == 0) & ~_is_blank(line)
    layouts = (
        spark.read.text(path)
        .select(
            line,
            "_metadata.file_path",
            F.when(is_header_candidate, F.monotonically_increasing_id()).alias("place"),
            opens_quotes(line).alias("opens"),
        )
        .groupBy("file_path")
        .agg(
            F.min_by(line, "place").alias("header"),
            F.collect_set("opens").alias("opens"),
        )
        .select("header", F.array_contains("opens", True).alias("spans_lines"))
        .dropna()
        .distinct()
        .collect()
    )
    if len(layouts) > 1 or any(layout.spans_lines for layout in layouts):
        return _read_records_by_header(spark, path)
    return {
        _parse_header(layout.header): _read_data_lines(spark, path)
        for layout in layouts
    }


def parse_records(records: DataFrame, types: Sequence[str]) -> DataFrame:
    """Parse records into ``field_0``, ``field_1``, etc.; empty or unparsable fields become null.

    ``misshapen_record`` holds the raw text of a record with too few or too many fields.
    """
    fields = {f"field_{index}": dtype for index, dtype in enumerate(types)}
    parsed = F.from_csv(
        "record", ddl({**fields, MALFORMED_RECORD_COLUMN: "string"}), DIALECT
    )
    record, n_fields = F.col("record"), len(types)
    is_malformed = F.isnotnull(f"parsed.{MALFORMED_RECORD_COLUMN}") & (
        has_more_fields(record, n_fields) | ~has_more_fields(record, n_fields - 1)
    )
    return (
        with_columns_no_pushdown(records, {"parsed": parsed})
        .withColumn(MALFORMED_RECORD_COLUMN, F.when(is_malformed, record))
        .select(
            *[f"parsed.{name}" for name in fields],
            MALFORMED_RECORD_COLUMN,
            "received_at",
        )
    )


def received_at() -> Column:
    """Return the modification time of each row's source file."""
    return (
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at")
    )


def _parse_header(header: str) -> tuple[str, ...]:
    return tuple(next(csv.reader(io.StringIO(header, newline=""))))


def _is_blank(line: Column) -> Column:
    return (F.ascii(line) <= 32) & matches_fully(line, r"[\x00-\x20]*")


def _read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read single-line records, using the CSV source to skip headers without a shuffle."""
    reader = spark.read.options(
        header=True, sep="\x01", quote="", columnNameOfCorruptRecord="all"
    )
    lines = reader.csv(path, schema="`first` string, `all` string")
    return lines.select(F.coalesce("all", "first").alias("record"), received_at())


def _read_records_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], DataFrame]:
    lines = _with_quote_state(_read_lines_with_quote_flags(spark, path))
    is_fragment = F.col("begins_inside") | _ends_inside_quotes()
    single_line_records = lines.filter(~is_fragment & ~F.col("is_blank"))
    multiline_records = materialize_columns(
        _merge_multiline_records(lines.filter(is_fragment))
    )
    records = single_line_records.select(*multiline_records.columns).union(
        multiline_records
    )
    records = records.withColumn("record", F.rtrim("text", F.lit("\r\n")))
    files_by_header = defaultdict(list)
    for file, header in records.filter("is_header").select("file", "record").collect():
        files_by_header[_parse_header(header)].append(file)

    def select_records(files: list[str]) -> DataFrame:
        in_files = (
            F.col("file").isin(files) if len(files_by_header) > 1 else F.lit(True)
        )
        return records.filter(in_files & ~F.col("is_header")).select(
            "record", "received_at"
        )

    return {header: select_records(files) for header, files in files_by_header.items()}


def _read_lines_with_quote_flags(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its file, input split, position and quote transition flags."""
    line = F.concat("value", F.lit("\n"))
    text = F.col("text")
    parts = F.when(line.contains("\r"), F.split(line, r"(?<=\r)(?!\n)")).otherwise(
        F.array(line)
    )
    return (
        spark.read.text(path, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            received_at(),
            F.explode(parts).alias("text"),
        )
        .withColumns(
            {"line": F.monotonically_increasing_id(), "is_blank": _is_blank(text)}
        )
        .withColumn("opens", opens_quotes(text))
        .withColumn("settles", F.col("opens") != closes_quotes(text))
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add the ``begins_inside`` and ``is_header`` flags.

    Only lines that can change the quote state are sorted, without their text. The ranges from each
    one that ends inside quotes to the next transition are then joined back on line number.
    """
    materialized = materialize_columns(lines, compression="zstd")
    is_header_candidate = (F.col("split") == 0) & ~F.col("is_blank")
    # Add a no-op transition just before the first line of each split.
    split_starts = materialized.groupBy(*_SPLIT).agg(
        (F.min("line") - 1).alias("line"),
        F.max("line").alias("last"),
        F.min(F.when(is_header_candidate, F.col("line"))).alias("header"),
    )
    quote_lines = materialized.filter("opens OR settles").select(
        *_SPLIT, "line", "opens", "settles"
    )
    split_window = Window.partitionBy(*_SPLIT).orderBy("line")
    range_end = F.coalesce(
        F.lead("line").over(split_window), F.first("last").over(split_window)
    )
    transitions = (
        union_all([split_starts, quote_lines])
        .fillna(False)
        .withColumn("until", range_end)
    )
    transitions = _propagate_quote_state_across_splits(transitions)
    continuations = transitions.filter(
        _ends_inside_quotes() & (F.col("until") > F.col("line"))
    ).selectExpr("explode(sequence(line + 1, until)) AS line", "true AS begins_inside")
    headers = transitions.dropna(subset="header").selectExpr(
        "header AS line", "true AS is_header"
    )
    line_flags = broadcast_if_small(
        materialize_columns(union_all([continuations, headers])), F.lit(0)
    )
    return materialized.join(line_flags, "line", "left").fillna(False)


def _propagate_quote_state_across_splits(transitions: DataFrame) -> DataFrame:
    """Compute ``begins_inside`` within each split, then correct it across split boundaries."""
    states = materialize_columns(
        _propagate_quote_state(transitions, _preceding_rows_window(_SPLIT, "line"))
    )
    split_transitions = states.groupBy(*_SPLIT).agg(
        F.max_by(_ends_inside_quotes(), "line").alias("opens"),
        F.bool_or("settles").alias("settles"),
    )
    splits = materialize(
        _propagate_quote_state(
            split_transitions, _preceding_rows_window(["file"], "split")
        )
    )
    eof_states = splits.groupBy("file").agg(
        F.max_by(_ends_inside_quotes(), "split").alias("inside")
    )
    if not eof_states.filter("inside").isEmpty():
        raise MalformedFileError("a quote stays open")
    initial_states = F.broadcast(
        splits.select(*_SPLIT, F.col("begins_inside").alias("entered_inside"))
    )
    should_invert = F.col("entered_inside") & ~F.col("is_settled")
    return states.join(initial_states, _SPLIT).withColumn(
        "begins_inside", F.col("begins_inside") != should_invert
    )


def _propagate_quote_state(
    transitions: DataFrame, preceding_rows: WindowSpec
) -> DataFrame:
    """Add ``begins_inside`` to each transition, assuming the first starts outside quotes.

    A ``settles`` transition resets the state: its result is independent of the incoming state.
    Any other toggles the state if ``opens`` is set and preserves it otherwise, so only the
    ``opens`` flags from the last reset onward matter.
    """
    n_opened = F.col("n_opened")
    n_opened_at_reset = F.col("at_settling")
    return (
        transitions.withColumn("n_opened", F.count_if("opens").over(preceding_rows))
        .withColumn(
            "at_settling",
            F.max(F.when(F.col("settles"), n_opened)).over(preceding_rows),
        )
        .withColumn(
            "begins_inside", (n_opened - F.zeroifnull(n_opened_at_reset)) % 2 == 1
        )
        .withColumn("is_settled", n_opened_at_reset.isNotNull())
        .drop("n_opened", "at_settling")
    )


def _ends_inside_quotes() -> Column:
    return F.col("opens") != (F.col("begins_inside") & ~F.col("settles"))


def _preceding_rows_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _merge_multiline_records(fragments: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row, even across split boundaries."""
    n_record_starts = F.count_if(~F.col("begins_inside"))
    split_offset = F.zeroifnull(
        F.sum("n").over(_preceding_rows_window(["file"], "split"))
    )
    offsets = (
        fragments.groupBy(*_SPLIT)
        .agg(n_record_starts.alias("n"))
        .withColumn("n", split_offset)
    )
    record_number = F.col("n") + n_record_starts.over(
        Window.partitionBy(*_SPLIT).orderBy("line")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line", "text")))[
        "text"
    ]
    return (
        fragments.join(F.broadcast(offsets), _SPLIT)
        .withColumn("number", record_number)
        .groupBy("file", "received_at", "number")
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.array_join(sorted_lines, "").alias("text"),
        )
        .drop("number")
    )
