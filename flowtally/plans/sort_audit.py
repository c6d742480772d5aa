"""Check a finished sort output against the lines it was made from.

Right and written lines are grouped once by their text; only texts written more than once
are looked up again. Whether a line stands too early is told from the sort key that its
text holds, so the right output is never written or numbered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.operators.parsing import parse_flows
from flowtally.operators.records import format_lines, with_total
from flowtally.plans.jobs import as_lines
from flowtally.sources.storage import cut_lineage
from flowtally.sources.text import read_numbered_lines

# Written lines that one task puts in order.
LINES_IN_BLOCK = 500_000


def out_of_order(lines: DataFrame, key: str = "key", place: str = "line_no", block: int = LINES_IN_BLOCK) -> DataFrame:
    """Those of ``lines`` whose ``key`` is lower than that of the line before by ``place``.

    The lines are cut into blocks of places. Each task looks at its own block and at one
    row that carries the last key of the blocks before, so no task sees all lines."""
    cut = lines.withColumn("_block", F.floor(F.col(place) / block))
    ends = cut.groupBy("_block").agg(F.max_by(key, place).alias("_key"))
    # one small row per block
    ends = ends.select("_block", F.lag("_key").over(Window.orderBy("_block")).alias("_carried"))
    before = F.lag(key).over(Window.partitionBy("_block").orderBy(place))
    ordered = cut.withColumn("_before", before).join(F.broadcast(ends), "_block")
    low = F.col(key) < F.coalesce("_before", "_carried")
    return ordered.where(low).select(*lines.columns)


def _place(line: str) -> Column:
    """A right line's place in the report order as a value that compares: ~total falls as the total grows."""
    fields = F.split(line, "\t")
    return F.struct(
        F.bitwise_not(fields[3].try_cast("long")).alias("weight"), fields[0].alias("phone"),
        fields[1].try_cast("long").alias("up_flow"),
    )


def audit_sort(spark: SparkSession, source: str | DataFrame, output: str) -> DataFrame:
    """One row per fault of the sorted text at ``output``: ``fault, value, line_no``.

    ``source`` is what was sorted, a path or lines. Faults:

    * ``unexpected``: a written line that the right output does not have;
    * ``repeated``: a right line written before already;
    * ``misplaced``: a right line that belongs above the nearest right line before it;
    * ``missing``: a right line that was not written (``line_no`` is null).

    A line can have several faults. An output without faults gives no rows."""
    records = with_total(parse_flows(as_lines(spark, source), on_error="drop"))
    written = read_numbered_lines(spark, output).select("value", F.col("pos").alias("line_no"))
    right = format_lines(records).select("value", F.lit(None).cast("long").alias("line_no"))
    texts = cut_lineage(right.unionByName(written).groupBy("value").agg(
        F.max(F.col("line_no").isNull()).alias("expected"),
        F.min("line_no").alias("first_no"),
        F.count("line_no").alias("n_written"),
    ))
    once = texts.where("n_written = 1").select("value", F.col("first_no").alias("line_no"), "expected", "first_no")
    often = texts.where("n_written > 1").select("value", "expected", "first_no")
    often = cut_lineage(written.join(often, "value")).select(*once.columns)
    placed = once.unionByName(often)
    early = out_of_order(placed.where("expected").select(_place("value").alias("key"), "line_no"))
    early = early.select(
        F.col("key.phone").alias("phone"), F.col("key.up_flow").alias("up_flow"),
        (F.bitwise_not("key.weight") - F.col("key.up_flow")).alias("down_flow"),
        F.bitwise_not("key.weight").alias("total_flow"), "line_no",
    )
    faults = {
        "missing": texts.where("n_written = 0").select("value", F.col("first_no").alias("line_no")),
        "unexpected": placed.where("not expected"),
        "repeated": often.where("expected and line_no > first_no"),
        "misplaced": format_lines(early),
    }
    found = [lines.select(F.lit(fault).alias("fault"), "value", "line_no") for fault, lines in faults.items()]
    return reduce(DataFrame.unionByName, found)
