"""Text sources and sinks for usage files.

Reading
    ``read_lines`` scans a file, folder or glob recursively with Spark's text
    source: one row per line, LF, CRLF and CR endings, compressed files by
    extension, a leading byte-order mark dropped, hidden files (``_x``, ``.x``)
    skipped. Files are split across tasks, so it scales with file size.

    ``read_lines_with_offsets`` also gives each line's byte offset in its
    file, which Spark's line reader does not expose. Large files are split across
    tasks here too: a task counts offsets from the start of its split, and a small
    table of the splits' sizes turns them into offsets in the file.

Writing
    ``write_lines`` writes a ``value`` column as headerless, unquoted text and
    fails if the path exists. An ordered DataFrame is written as ordered part
    files; ``read_numbered_lines`` reads such output back with each line's
    position.
"""

from __future__ import annotations

import os
import re
import shutil
import sys
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowtally.sources.storage import (
    _fs_and_path,
    create_marker,
    file_sizes,
    is_mounted,
    publish_folder,
    remove_own_folder,
    require_absent,
    staging_folder,
)

# File-name endings of compression codecs the text source decompresses.
COMPRESSION_SUFFIX = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"
# Lines per output part file.
LINES_PER_FILE = 1_000_000
# Largest table of splits that is broadcast to the lines read.
MAX_BROADCAST_SPLITS = 200_000

_BOM = b"\xef\xbb\xbf"


def qualified_root(spark: SparkSession, root: str) -> str:
    """Path part (no scheme or authority) of the fully qualified ``root``."""
    fs, hpath = _fs_and_path(spark, root)
    return str(fs.makeQualified(hpath).toUri().getPath()).rstrip("/")


def _uri_path(uri: Column) -> Column:
    """Path part of a file URI, percent-escapes decoded ('+' kept as is)."""
    no_scheme = F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.try_url_decode(F.regexp_replace(no_scheme, r"\+", "%2B"))


def relative_src_path(file_uri: Column, root_path: str) -> Column:
    """The file's path below ``root_path`` with a leading slash and without a
    compression suffix, e.g. ``/dt=2026-10-14/edge07/flow-1.txt``."""
    full = _uri_path(file_uri)
    rel = F.when(
        full.startswith(root_path + "/"), F.substring(full, len(root_path) + 1, 1 << 30)
    ).otherwise(full)
    return F.regexp_replace(rel, COMPRESSION_SUFFIX, "")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every visible file under ``path``.

    Columns: ``src_path`` (relative to ``path``), ``file_mtime`` and ``value``
    (the line without its ending).
    """
    root = qualified_root(spark, path)
    raw = spark.read.format("text").option("recursiveFileLookup", "true").load(path)
    return raw.select(
        relative_src_path(F.col("_metadata.file_path"), root).alias("src_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_mtime"),
        F.col("value"),
    )


def _line_spans(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte positions of the lines of one file.

    A line ends at LF, CR or CRLF; a final terminator does not open an empty
    last line, and a file without a final terminator still ends its last line.
    """
    n = buf.size
    if n == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty
    cr = buf == 13
    lf = buf == 10
    lf_in_crlf = np.zeros(n, dtype=bool)
    lf_in_crlf[1:] = lf[1:] & cr[:-1]
    term = np.flatnonzero(cr | (lf & ~lf_in_crlf)).astype(np.int64)
    next_is_lf = np.zeros(n, dtype=bool)
    next_is_lf[:-1] = lf[1:]
    term_len = np.where(cr[term] & next_is_lf[term], 2, 1).astype(np.int64)
    starts = np.concatenate([np.zeros(1, dtype=np.int64), term + term_len])
    ends = np.concatenate([term, np.array([n], dtype=np.int64)])
    if starts[-1] == n:
        starts, ends = starts[:-1], ends[:-1]
    return starts, ends


def _cut_lines(buf: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Start positions and texts of the lines in ``buf``.

    A leading byte-order mark is dropped from the first line but still counts in
    later positions."""
    starts, ends = _line_spans(buf)
    if starts.size == 0:
        return starts, pa.array([], pa.binary())
    mark = min(3, int(ends[0])) if bytes(buf[:3]) == _BOM else 0
    keep = np.ones(buf.size + 2, dtype=bool)
    keep[ends] = False
    after = np.append(starts[1:], buf.size)
    keep[ends[after - ends == 2] + 1] = False
    keep[:mark] = False
    lengths = ends - starts
    lengths[0] -= mark
    offsets = np.concatenate([np.zeros(1, dtype=np.int64), np.cumsum(lengths)])
    data = buf[keep[: buf.size]]
    values = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), starts.size, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return starts, values.cast(pa.binary())


def split_file_lines(batches):
    """mapInArrow body: whole files in, one row per line with its byte offset.

    ``_content`` (binary) holds a file; its other columns are repeated for each line.
    Output adds ``line_offset`` and ``value`` (binary, the line without its ending)."""
    for batch in batches:
        names = [name for name in batch.schema.names if name != "_content"]
        for content, *others in zip(*(batch.column(c) for c in ("_content", *names))):
            held = content.as_buffer()
            starts, values = _cut_lines(np.frombuffer(held if held is not None else b"", dtype=np.uint8))
            if starts.size:
                yield pa.RecordBatch.from_arrays(
                    [*(pa.repeat(other, starts.size) for other in others), pa.array(starts), values],
                    names=[*names, "line_offset", "value"],
                )


def split_part_lines(batches):
    """mapInArrow body: the LF-ended records of file splits in, one row per line.

    Input columns ``_file``, ``_mtime_us``, ``_split`` (where the split begins) and
    ``_content`` (the record with its LF), in file order. ``line_offset`` counts
    from the split's first record."""
    names = ["_file", "_mtime_us", "_split"]
    current, before = None, 0
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        contents = batch.column("_content").cast(pa.large_binary())
        bounds = np.frombuffer(contents.buffers()[1], np.int64)[contents.offset : contents.offset + n + 1]
        data = np.frombuffer(contents.buffers()[2], np.uint8)
        changed = np.zeros(n, dtype=bool)
        for name in ("_file", "_split"):
            column = batch.column(name)
            changed[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]))
        edges = [0, *np.flatnonzero(changed).tolist(), n]
        for first, last in zip(edges[:-1], edges[1:]):
            keys = [batch.column(name)[first] for name in names]
            if current != (keys[0], keys[2]):
                current, before = (keys[0], keys[2]), 0
            buf = data[bounds[first] : bounds[last]]
            starts, values = _cut_lines(buf)
            yield pa.RecordBatch.from_arrays(
                [*(pa.repeat(k, starts.size) for k in keys), pa.array(starts + before), values],
                names=[*names, "line_offset", "value"],
            )
            before += buf.size


LINE_SPLIT_SCHEMA = "_file string, _mtime_us long, line_offset long, value binary"
PART_SPLIT_SCHEMA = "_file string, _mtime_us long, _split long, line_offset long, value binary"


def _typed_lines(lines: DataFrame, src_path: str) -> DataFrame:
    return lines.select(
        F.col(src_path).alias("src_path"),
        F.col("line_offset"),
        F.timestamp_micros("_mtime_us").cast("timestamp_ntz").alias("file_mtime"),
        F.col("value").cast("string").alias("value"),
    )


def lines_from_whole_files(files: DataFrame, root_path: str) -> DataFrame:
    """Cut whole-file rows (``_file`` URI, ``_mtime_us``, ``_content``) into lines.

    Works on batch and streaming DataFrames alike. The name is taken from the URI once
    for each file, not for each line.
    """
    named = files.withColumn("_file", relative_src_path(F.col("_file"), root_path))
    return _typed_lines(named.mapInArrow(split_file_lines, LINE_SPLIT_SCHEMA), "_file")


def cut_files(files: DataFrame) -> DataFrame:
    """Every line of whole-file rows (``_content``) as ``line_offset`` and ``value``, after the
    files' other columns. Fewer of these make it faster, since each line carries them."""
    columns = StructType([*files.drop("_content").schema]).add("line_offset", "long").add("value", "binary")
    return files.mapInArrow(split_file_lines, columns).withColumn("value", F.col("value").cast("string"))


def whole_file_columns() -> list[Column]:
    """Columns of a whole-text scan that ``lines_from_whole_files`` expects."""
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.unix_micros(F.col("_metadata.file_modification_time")).alias("_mtime_us"),
        F.col("value").cast("binary").alias("_content"),
    ]


def _few_splits(spark: SparkSession, path: str) -> bool:
    """Whether the files under ``path`` surely have at most ``MAX_BROADCAST_SPLITS`` splits.

    Reads file sizes only."""
    sizes = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files, size = sizes.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    jvm_conf = spark._jsparkSession.sessionState().conf()
    least = max(1, min(jvm_conf.filesMaxPartitionBytes(), jvm_conf.filesOpenCostInBytes()))
    return files + size // least <= MAX_BROADCAST_SPLITS


def read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines`` plus ``line_offset``, the byte offset of each line's
    start in its (decompressed) file.

    Plain files are read in splits. A second scan adds up the bytes of each split,
    which gives the offset of its first line; what a file has beyond its lines is a
    byte-order mark. Compressed files cannot be split and are read whole, each by
    one task, so one must hold less than 2 GB of text.

    Columns: ``src_path``, ``line_offset``, ``file_mtime``, ``value``.
    """
    root = qualified_root(spark, path)
    text = spark.read.format("text").option("recursiveFileLookup", "true")
    packed = text.option("wholetext", "true").option("pathGlobFilter", "*.{gz,bz2,deflate,lz4,snappy,zst}").load(path)
    packed = lines_from_whole_files(packed.select(*whole_file_columns()), root)

    text = spark.read.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")
    file = F.col("_metadata.file_path")
    records = text.load(path).where(~file.rlike(COMPRESSION_SUFFIX)).select(
        file.alias("_file"),
        F.unix_micros(F.col("_metadata.file_modification_time")).alias("_mtime_us"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_size").alias("_size"),
        F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("_content"),
    )
    splits = records.groupBy("_file", "_split", "_size").agg(F.sum(F.octet_length("_content")).alias("_bytes"))
    whole_file = Window.partitionBy("_file")
    earlier = whole_file.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_file",
        "_split",
        relative_src_path(F.col("_file"), root).alias("_name"),
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_before"),
        # the last line may lack its LF, so a mark leaves two or three bytes over
        F.when(F.col("_size") - F.sum("_bytes").over(whole_file) >= 2, 3).otherwise(0).alias("_mark"),
    )
    if _few_splits(spark, path):
        splits = F.broadcast(splits)
    lines = records.drop("_size").mapInArrow(split_part_lines, PART_SPLIT_SCHEMA)
    place = F.col("_before") + F.col("line_offset")
    # both scans cut the files alike unless the cluster grew or shrank in between
    known = F.coalesce(place, F.raise_error(F.lit("files were split differently in two scans; run the job again")).cast("long"))
    lines = lines.join(splits, ["_file", "_split"], "left").withColumn(
        "line_offset", F.when(known > 0, known + F.col("_mark")).otherwise(known)
    )
    return _typed_lines(lines, "_name").unionByName(packed)


def _part_place(name: str) -> tuple[int, int]:
    """Task and file number of a part file; names pad them to five and three digits only."""
    task, file = re.search(r"part-(\d+)", name), re.search(r"-c(\d+)[^-]*$", name)
    return int(task[1]), int(file[1]) if file else 0


def _copy_into(target: str):
    def copy(part: tuple[str, int]) -> None:
        """Copy a file to its place in ``target``; a task that runs twice writes the same bytes again."""
        source, place = part
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(source, "rb") as read, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as write:
            write.seek(place)
            shutil.copyfileobj(read, write, 1 << 20)

    return copy


def _write_one_file(lines: DataFrame, path: str, lines_per_file: int) -> None:
    """Write ``lines`` as one file without a task that sees them all.

    Tasks write ordered part files first; the sizes of these give each one's place in
    the whole file, to which tasks copy them side by side."""
    spark = lines.sparkSession
    parts, whole = staging_folder(spark, path), staging_folder(spark, path)
    try:
        lines.write.option("maxRecordsPerFile", lines_per_file).option("compression", "none").text(parts)
        folder, places, before = qualified_root(spark, parts), [], 0
        sizes = file_sizes(spark, parts)
        for name in sorted(sizes, key=_part_place):
            places.append((f"{folder}/{name}", before))
            before += sizes[name]
        name = f"part-00000-{uuid.uuid4()}-c000.txt"
        copy = _copy_into(f"{qualified_root(spark, whole)}/{name}")
        spark.sparkContext.parallelize(places, len(places)).foreach(copy)
        if file_sizes(spark, whole) != {name: before}:
            raise OSError(f"{whole} is not shared by all tasks")
        create_marker(spark, f"{whole}/_SUCCESS", "")
        publish_folder(spark, whole, path)
    finally:
        remove_own_folder(spark, parts)
        remove_own_folder(spark, whole)


def write_lines(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    lines_per_file: int = LINES_PER_FILE,
    partition_by: list[str] | None = None,
) -> None:
    """Write the ``value`` column as plain text lines; fail if ``path`` exists.

    Part files keep the DataFrame's partition order, so an ordered DataFrame
    reads back in order by file name. ``single_file`` writes one file in that order:
    in a mounted file system many tasks write it together, in other stores one task
    must take all lines. ``partition_by`` writes one ``col=value`` folder per key.
    """
    spark = df.sparkSession
    require_absent(spark, path)
    cols = ["value", *(partition_by or [])]
    out = df.select(*cols)
    if single_file and not partition_by and is_mounted(spark, path):
        _write_one_file(out, path, lines_per_file)
        return
    if single_file:
        # partitions arrive in any order, so each line carries its place
        placed = out.withColumn("_place", F.monotonically_increasing_id())
        writer = placed.repartition(1).sortWithinPartitions("_place").drop("_place").write
    else:
        writer = out.write.option("maxRecordsPerFile", lines_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.mode("errorifexists").format("text").save(path)


def write_by_area(df: DataFrame, path: str, area: str = "area", lines_per_file: int = LINES_PER_FILE) -> None:
    """Write each area's ``value`` lines under ``path/area=N``; fail if ``path``
    exists. Order the DataFrame by ``(area, ...)`` first to get ordered files
    per area."""
    write_lines(df, path, lines_per_file=lines_per_file, partition_by=[area])


def read_numbered_lines(
    spark: SparkSession, path: str, by: list[str] | None = None
) -> DataFrame:
    """Read text output written by ``write_lines`` with each line's position.

    ``pos`` is the 1-based line number over the part files in name order,
    counted separately per ``by`` folder key (for ``area=N`` folders).
    Files are read in splits, so one may have any size. A second scan counts the
    lines of each split, which gives the position of its first line.
    """
    by = list(by or [])
    text = spark.read.format("text").option("lineSep", "\n").load(path)
    if any(c not in text.columns for c in by):
        # no rows were written, so there are no key folders to read keys from
        keys = ", ".join(f"{c} int" for c in by)
        return spark.createDataFrame([], f"{keys}, pos long, value string")
    split = ["_file", "_split", "_part"]
    row = F.monotonically_increasing_id()
    lines = text.select(
        *by,
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.spark_partition_id().alias("_part"),
        row.alias("_row"),
    )
    splits = lines.groupBy(*by, *split).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    # by number, since names pad task numbers to five digits and file counters to three only
    numbers = [F.regexp_extract("_file", part, 1).try_cast("long") for part in (r"part-(\d+)[^/]*$", r"-c(\d+)[^/-]*$")]
    earlier = Window.partitionBy(*by).orderBy(*numbers, "_file", "_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(*split, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    if _few_splits(spark, path):
        splits = F.broadcast(splits)
    # both scans cut the files alike unless the cluster grew or shrank in between
    known = F.coalesce(F.col("_before"), F.raise_error(F.lit("files were split differently in two scans; run the job again")).cast("long"))
    return lines.join(splits, split, "left").select(*by, (known + F.col("_row") - F.col("_first") + 1).alias("pos"), "value")


# Task-side functions in this module are shipped to executors by value, so the
# workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
