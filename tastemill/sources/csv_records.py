"""Parse the lines of CSV files into numbered records, in parallel for files of any size.

Spark's built-in reader assigns a file with multi-line fields to a single task. This module instead
reads files as lines, by input split (the `piece` column), in two passes. The first pass only counts.
It divides each split into *segments* (the `stretch` column), starting a new one at every line that
might open a multi-line field, so most splits are a single segment. A segment's contribution to its
file depends only on whether it starts inside quotes, so it is summarized for both initial states,
and a prefix scan over the summaries resolves the actual state. Only these summaries are
materialized. The second pass uses them to assign each line its record number. All processing stays
in the JVM.

A quote opens a quoted field only at the start of the field; anywhere else it is a literal character.
Inside quotes, a doubled quote is an escaped quote. Lines end in LF or CRLF, and empty lines outside
quotes are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    isnull,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tastemill.session import task_slots, apply_default_settings
from tastemill.sources.landing import original_file_name
from tastemill.sources.scratch import materialize_with_metrics

# Maximum number of segments to broadcast. Above this threshold, the join shuffles the lines instead.
BROADCAST_STRETCHES = 1_000_000

_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED}\z'

_STRETCH = ["file_hash", "piece", "stretch"]


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each `line` with its `file` and split offset (`piece`), in batch or streaming mode."""
    source_columns = ("value", "_metadata.file_path", "_metadata.file_block_start")
    return (
        reader.text(path, lineSep="\n")
        .select(*source_columns)
        .toDF("line", "file", "piece")
    )


def _is_empty() -> Column:
    return col("line").isin("", "\r")


def _with_running_count(lines: DataFrame, condition: Column, name: str) -> DataFrame:
    """Add a per-partition running count of lines matching `condition`, without a window shuffle.

    Matching lines are temporarily duplicated, so a new monotonic id exceeds `serial` by their count.
    """
    copy_flags = when(condition, lit([False, True])).otherwise(lit([True]))
    running_count = monotonically_increasing_id() - col("serial")
    exploded_df = lines.withColumn("is_own", explode(copy_flags))
    return exploded_df.withColumn(name, running_count).filter("is_own").drop("is_own")


def _number_lines(lines: DataFrame) -> DataFrame:
    """Add the `opens` flag and three per-partition running counters.

    `opens` is true if a line that starts outside quotes would end inside them. `serial` increments
    on every line, `filled` on non-empty lines, and `stretch` on lines where `opens` is true.
    """
    opens_quote = col("line").contains('"') & col("line").rlike(_ENDS_IN_QUOTES)
    lines = lines.withColumns(
        {"serial": monotonically_increasing_id(), "opens": opens_quote}
    )
    lines = _with_running_count(
        _with_running_count(lines, col("opens"), "stretch"), _is_empty(), "empty"
    )
    return lines.withColumn("filled", col("serial") - col("empty"))


def _summarize_segments(numbered_df: DataFrame) -> DataFrame:
    """Aggregate each segment to its `first` and `last` serial and its `start` and `end` `filled` values.

    `opens` and `stays_open` indicate whether the first line ends inside quotes when it starts outside
    or inside them, respectively. In either case the record continues to the line with serial
    `closer`, whose `filled` value is `closed`.
    """
    line, opens_quote = col("line"), col("opens")
    closes_quote = line.contains('"') & ~concat(lit('"'), line).rlike(_ENDS_IN_QUOTES)
    is_closing_line = col("closes") & ~opens_quote
    return (
        numbered_df.withColumn("closes", closes_quote)
        .groupBy("file", "piece", "stretch")
        .agg(
            F.min("serial").alias("first"),
            F.max("serial").alias("last"),
            F.min(col("filled") - (~_is_empty()).cast("int")).alias("start"),
            F.max("filled").alias("end"),
            bool_or(opens_quote).alias("opens"),
            bool_and(~(opens_quote & col("closes"))).alias("stays_open"),
            F.min(when(is_closing_line, col("serial"))).alias("closer"),
            F.min(when(is_closing_line, col("filled"))).alias("closed"),
        )
    )


def _segment_structure(starts_in_quotes: Column) -> tuple[Column, Column, Column]:
    """Describe a segment as a head, possibly part of a multi-line record, then single-line records.

    Returns the number of records the head starts (0 or 1), whether the head continues to the closing
    line, and the `filled` value after which every non-empty line is a record.
    """
    opens_quote = col("opens")
    head_continues = when(starts_in_quotes, col("stays_open")).otherwise(opens_quote)
    head_end = when(head_continues, coalesce("closed", "end"))
    resume_offset = head_end.otherwise(col("start") + opens_quote.cast("int"))
    return (opens_quote & ~starts_in_quotes).cast("int"), head_continues, resume_offset


def _segment_transition(starts_in_quotes: bool) -> Column:
    """Return the number of `records` a segment starts and its end state (`ends`: 1 in quotes, else 0)."""
    head_count, head_continues, resume_offset = _segment_structure(
        lit(starts_in_quotes)
    )
    end_state = (head_continues & isnull("closer")).cast("bigint")
    return struct(
        (head_count + col("end") - resume_offset).alias("records"),
        end_state.alias("ends"),
    )


def _compose_transitions(
    transitions_df: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    """Add the exclusive (`before`) and inclusive (`through`) prefix scans of each group's transitions.

    Like a row's own `effects`, each is a pair indexed by initial state: outside quotes, then inside.
    """
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end_if_outside, end_if_inside = (
        col("effects")[initial_state]["ends"] for initial_state in (0, 1)
    )
    # Each transition either resets the quote state to a constant, preserves it, or inverts it.
    transitions_df = transitions_df.withColumn(
        "flips", count_if(end_if_outside > end_if_inside).over(preceding_window)
    )
    reset_state = when(end_if_outside == end_if_inside, end_if_inside + col("flips"))
    last_reset = last(reset_state, ignorenulls=True).over(preceding_window)
    states = (
        (coalesce(last_reset, lit(initial_state)) + col("flips")) % 2
        for initial_state in (0, 1)
    )
    exclusive_scan, inclusive_scan = [], []
    for state in (col("states")[initial_state] for initial_state in (0, 1)):
        transition = col("effects")[state]
        prior_count = coalesce(
            F.sum(transition["records"]).over(preceding_window), lit(0)
        )
        exclusive_scan.append(struct(prior_count.alias("records"), state.alias("ends")))
        inclusive_scan.append(
            transition.withField("records", prior_count + transition["records"])
        )
    scan_columns = {"before": array(*exclusive_scan), "through": array(*inclusive_scan)}
    return transitions_df.withColumn("states", array(*states)).withColumns(scan_columns)


def _resolve_segment_states(numbered_df: DataFrame) -> DataFrame:
    """Resolve each segment's parser state by composing transitions within splits, then within files."""
    summaries_df = _summarize_segments(numbered_df).withColumn(
        "effects", array(_segment_transition(False), _segment_transition(True))
    )
    segments_df = _compose_transitions(summaries_df, ["file", "piece"], "stretch")
    splits_df = segments_df.groupBy("file", "piece").agg(
        max_by("through", "stretch").alias("effects")
    )
    file_end_state = max_by(col("through")[0], "piece").over(Window.partitionBy("file"))
    splits_df = _compose_transitions(splits_df, ["file"], "piece").select(
        "file", "piece", col("before")[0].alias("entry"), file_end_state.alias("whole")
    )
    prior_state = col("before")[col("entry.ends")]
    head_count, head_continues, resume_offset = _segment_structure(
        prior_state["ends"] == 1
    )
    records_started = col("entry.records") + prior_state["records"] + head_count
    return segments_df.join(splits_df, ["file", "piece"]).select(
        xxhash64("file").alias("file_hash"),
        original_file_name(col("file")).alias("file_name"),
        *("piece", "stretch", "first", "last"),
        records_started.alias("begun"),
        resume_offset.alias("resume"),
        when(head_continues, coalesce("closer", "last")).alias("head_until"),
        ((col("whole.ends") == 1) & (col("whole.records") == records_started)).alias(
            "never_closes"
        ),
    )


def _assign_record_numbers(lines: DataFrame) -> tuple[DataFrame, bool]:
    """Return the lines with `record_no` and `spans` added, and whether any record is multi-line."""
    # Both passes must use the same input splits, even if executors are added or removed in between.
    spark = lines.sparkSession
    apply_default_settings(
        spark, {"spark.sql.files.minPartitionNum": str(task_slots(spark))}
    )
    numbered_df = _number_lines(lines)
    segments_df, metrics = materialize_with_metrics(
        _resolve_segment_states(numbered_df),
        stretches=count("*"),
        spanning=count("head_until"),
    )
    if metrics["stretches"] <= BROADCAST_STRETCHES:
        segments_df = broadcast(segments_df)
    joined_df = numbered_df.withColumn("file_hash", xxhash64("file")).join(
        segments_df, _STRETCH, "left"
    )
    serial = col("serial")
    error_message = format_string("%s changed while it was read", "file")
    record_no = col("begun") + greatest(col("filled") - col("resume"), lit(0)) - 1
    record_no = when(serial.between(col("first"), col("last")), record_no)
    is_multiline = col("opens") | (serial <= col("head_until")).eqNullSafe(True)
    record_columns = {
        "record_no": record_no.otherwise(raise_error(error_message)),
        "spans": is_multiline,
    }
    return joined_df.withColumns(record_columns), metrics["spanning"] > 0


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, rf'(?s)\A"({_QUOTED})"(.*)', group)
            for group in (1, 2)
        )
        unescaped = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    unquoted_fields = when(record.contains('"'), transform(raw_fields, unquote))
    return unquoted_fields.otherwise(split(record, ","))


def split_records(lines: DataFrame) -> DataFrame:
    """Parse `scan_lines` rows into `file`, `file_name`, `record_no`, `record` and `fields`.

    The header is record 0. An unclosed quote consumes the rest of its file. Those lines are not
    concatenated: each becomes a row with the same `record_no` and null `fields`.
    """
    numbered_df, has_multiline = _assign_record_numbers(lines)
    key_columns = ["file", "file_name", "record_no"]
    is_unclosed = col("spans") & col("never_closes")
    is_fragment = col("spans") & ~col("never_closes")
    is_record = ~is_fragment & ~_is_empty()
    records_df = numbered_df.filter(is_record).select(
        *key_columns, "line", is_unclosed.alias("is_unclosed")
    )
    if has_multiline:
        fragments = sort_array(collect_list(struct("piece", "serial", "line")))["line"]
        multiline_df = (
            numbered_df.filter(is_fragment)
            .groupBy(*key_columns)
            .agg(array_join(fragments, "\n"), lit(False))
        )
        records_df = records_df.union(multiline_df)
    line = col("line")
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    fields = when(~col("is_unclosed"), _fields(col("record")))
    # The generator blocks predicate pushdown, so each record is parsed once rather than per filter.
    exploded_fields = explode(array(fields)).alias("fields")
    return records_df.withColumn("record", record).select(
        *key_columns, "record", exploded_fields
    )
