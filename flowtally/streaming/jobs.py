"""Streaming jobs over a landing folder of usage text files.

Files that land under the landing folder (any depth) are picked up whole, in
modification-time order, a trigger at a time. Every job keeps its progress
(which files were read) and its state in a checkpoint folder, so it can be
stopped after any batch and started again with the same paths: each file
still counts exactly once.

Published outputs never delete anything:

* Running totals (per phone, per area, whole input) come from Spark's state
  store in update mode. Each batch appends the keys it changed to a parquet
  changelog partitioned by ``batch_id``; ``latest_rows`` reads the newest row
  per key. A batch replayed after a crash appends identical rows again,
  which the reader tolerates. ``compact_changelog`` folds the log into a
  snapshot that later reads start from, so reads do not grow with history.
* Record and quarantine outputs use Spark's parquet file sink, whose commit
  log makes appends exactly-once.
* The ordered record list has a module of its own, ``sorted_list``.

For large key counts, run the session with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.areas import area_of_key
from flowtally.operators.parsing import label_lines, parse_flows
from flowtally.operators.records import with_total
from flowtally.sources.storage import list_names, path_exists
from flowtally.sources.text import lines_from_whole_files, qualified_root, relative_src_path, whole_file_columns

RECORD = ["phone", "up_flow", "down_flow"]
LINE_KEY = ["src_path", "line_offset"]
COMPACTED = "_compacted"
# A century: files are read whatever their modification time.
ANY_AGE = "36500d"
# Most tasks in which Spark looks up the files of a batch; by default it takes one for each file.
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _landing_files(spark: SparkSession, max_files_per_trigger: int | None, options: dict[str, str] | None):
    """Stream reader of all text files in a landing folder.

    A file counts however old its modification time is; Spark would otherwise skip files
    more than a week older than the newest one. It remembers the names of all files seen
    for that; ``options`` for its file source, e.g. ``{"maxFileAge": "60d"}``, bound them.

    Lowers the session's ``LOOKUP_TASKS`` to a few for each core."""
    few = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LOOKUP_TASKS)) > few:
        spark.conf.set(LOOKUP_TASKS, str(few))
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_AGE)
        .options(**(options or {}))
    )
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader


def landing_values(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Streaming ``value`` of every line landing under ``landing``, for jobs that do not
    ask where a line stands.

    Each file comes in one batch, but Spark's line reader splits large ones over tasks."""
    return _landing_files(spark, max_files_per_trigger, options).load(landing)


def landing_lines(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Streaming lines of the files landing under ``landing``:
    ``src_path, line_offset, file_mtime, value``.

    Each file is read whole in one batch, so a file never splits across
    batches and every line keeps its byte offset; landing files must each fit
    in one task (usage files are a few thousand lines).
    """
    whole = _landing_files(spark, max_files_per_trigger, options).option("wholetext", "true").load(landing)
    return lines_from_whole_files(whole.select(*whole_file_columns()), qualified_root(spark, landing))


def landing_files(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Streaming whole files landing under ``landing``, ``src_path, file_mtime, _content``, for
    jobs that choose among files before they cut them into lines with ``cut_files``.

    Files without a line are left out. Each file must fit in one task."""
    whole = _landing_files(spark, max_files_per_trigger, options).option("wholetext", "true").load(landing)
    return whole.select(*whole_file_columns()).where(F.octet_length("_content") > 0).select(
        relative_src_path(F.col("_file"), qualified_root(spark, landing)).alias("src_path"),
        F.timestamp_micros("_mtime_us").cast("timestamp_ntz").alias("file_mtime"),
        "_content",
    )


def start(df_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a stream that keeps its progress in ``checkpoint``; by default it ends after the files at hand."""
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _changelog_writer(output: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        """Append the keys this batch changed, tagged with its id."""
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        tagged.write.mode("append").partitionBy("batch_id").parquet(output)

    return publish


def _newest(log: DataFrame, key: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in (*key, "batch_id")]
    latest = log.groupBy(*key).agg(
        F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_v")
    )
    return latest.select(*key, *[F.col("_v")[c].alias(c) for c in (*values, "batch_id")])


def latest_compaction(spark: SparkSession, output: str) -> tuple[str, int] | None:
    """Folder and last batch of the newest complete compaction of a changelog."""
    base = f"{output}/{COMPACTED}"
    for name in sorted(list_names(spark, base), reverse=True):
        if path_exists(spark, f"{base}/{name}/_SUCCESS"):
            return f"{base}/{name}", int(name.split("-")[0])
    return None


def latest_rows(spark: SparkSession, output: str, key: list[str]) -> DataFrame:
    """The newest published row per key of a changelog written by a totals
    stream (an empty key list means one row overall).

    Reads the newest compaction, if any, plus only the batch folders after it
    (partition pruning on ``batch_id``)."""
    log = spark.read.parquet(output)
    compacted = latest_compaction(spark, output)
    if compacted is not None:
        folder, upto = compacted
        log = spark.read.parquet(folder).unionByName(log.where(F.col("batch_id") > upto))
    return _newest(log, key).drop("batch_id")


def compact_changelog(spark: SparkSession, output: str, key: list[str]) -> str:
    """Write the newest row per key into a new hidden folder
    ``output/_compacted/<batch>-<id>`` that later reads start from.

    The newest batch is left out, since the stream may still be writing it.
    Older batch folders stay in place for the owner to expire."""
    log = spark.read.parquet(output)
    newest = log.agg(F.max("batch_id")).first()[0]
    upto = log.where(F.col("batch_id") < F.lit(newest)).agg(F.max("batch_id")).first()[0]
    if upto is None:
        raise FileNotFoundError(f"no finished batch yet under {output}")
    compacted = latest_compaction(spark, output)
    if compacted is not None:
        folder, done = compacted
        log = spark.read.parquet(folder).unionByName(log.where(F.col("batch_id") > done))
    target = f"{output}/{COMPACTED}/{upto:012d}-{uuid.uuid4().hex[:12]}"
    _newest(log.where(F.col("batch_id") <= upto), key).write.mode("errorifexists").parquet(target)
    return target


def _running_totals(records: DataFrame, key: list[str]) -> DataFrame:
    out = records.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("up_flow").alias("up_flow"),
        F.sum("down_flow").alias("down_flow"),
    ).withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))
    return out.select(*key, "n_lines", "up_flow", "down_flow", "total_flow")


def phone_totals_stream(
    spark: SparkSession, landing: str, checkpoint: str, output: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Per-phone ``n_lines, up_flow, down_flow, total_flow`` kept current;
    read them with ``latest_rows(spark, output, ["phone"])``."""
    records = parse_flows(landing_values(spark, landing, max_files_per_trigger, options), on_error="drop")
    totals = _running_totals(records, ["phone"])
    writer = totals.writeStream.outputMode("update").foreachBatch(_changelog_writer(output))
    return start(writer, checkpoint, trigger)


def area_totals_stream(
    spark: SparkSession, landing: str, checkpoint: str, output: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Per-area ``n_lines, up_flow, down_flow, total_flow`` kept current.

    Lines are combined per area inside each task before the state update, so
    the five keys never hold raw rows."""
    lines = landing_values(spark, landing, max_files_per_trigger, options)
    records = parse_flows(lines, on_error="drop").withColumn("area", area_of_key("phone"))
    totals = _running_totals(records, ["area"])
    writer = totals.writeStream.outputMode("update").foreachBatch(_changelog_writer(output))
    return start(writer, checkpoint, trigger)


def record_counts_stream(
    spark: SparkSession, landing: str, checkpoint: str, output: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Running ``input_rows, rejected_rows, valid_rows`` over all landed lines;
    read with ``latest_rows(spark, output, [])``."""
    lines = landing_values(spark, landing, max_files_per_trigger, options)
    labelled = label_lines(lines)
    counts = labelled.groupBy().agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"),
        F.count_if(F.col("reason").isNull()).alias("valid_rows"),
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_changelog_writer(output))
    return start(writer, checkpoint, trigger)


def quarantine_stream(
    spark: SparkSession, landing: str, checkpoint: str, records_out: str, quarantine_out: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append each valid line's record to ``records_out`` and each invalid
    line with its reason to ``quarantine_out``, exactly once.

    Two queries with their own checkpoints (``checkpoint/records`` and
    ``checkpoint/quarantine``) and parquet file sinks, whose commit logs
    skip a batch that was already written.
    """
    records = parse_flows(landing_lines(spark, landing, max_files_per_trigger, options), on_error="drop", keep=LINE_KEY)
    labelled = label_lines(landing_lines(spark, landing, max_files_per_trigger, options))
    rejects = labelled.where(F.col("reason").isNotNull()).select(*LINE_KEY, "value", "reason")
    q1 = start(records.writeStream.format("parquet").option("path", records_out),
                f"{checkpoint}/records", trigger)
    q2 = start(rejects.writeStream.format("parquet").option("path", quarantine_out),
                f"{checkpoint}/quarantine", trigger)
    return q1, q2


def distinct_records_stream(
    spark: SparkSession, landing: str, checkpoint: str, output: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append each distinct record (with ``total_flow``) the first time it
    arrives; the seen set lives in the state store."""
    records = parse_flows(landing_values(spark, landing, max_files_per_trigger, options), on_error="drop")
    fresh = with_total(records.dropDuplicates(RECORD))
    writer = fresh.writeStream.format("parquet").option("path", output)
    return start(writer, checkpoint, trigger)
