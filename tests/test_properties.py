"""Laws that hold for any input: parsing inverts formatting, tie modes and
positions do not depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowtally.operators.areas import assign_area
from flowtally.operators.ordering import record_order, spread_ties, with_position
from flowtally.operators.parsing import parse_flows
from flowtally.operators.records import collapse_ties, format_lines, with_total

# Made-up phones: any text without TAB or line breaks that is not empty.
phones = st.text(
    alphabet=st.characters(blacklist_characters="\t\n\r", blacklist_categories=("Cs",)),
    min_size=3,
    max_size=12,
)
volumes = st.integers(min_value=-(2**40), max_value=2**40)
records = st.lists(st.tuples(phones, volumes, volumes), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
SCHEMA = "phone string, up_flow long, down_flow long"


@SETTINGS
@given(rows=records)
def test_parsing_inverts_formatting(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    lines = format_lines(with_total(df)).select("value")
    back = parse_flows(lines, on_error="fail").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


@SETTINGS
@given(rows=records, parts=st.integers(min_value=1, max_value=6))
def test_distinct_is_idempotent_and_partition_free(spark, rows, parts):
    df = with_total(spark.createDataFrame(rows, SCHEMA).repartition(parts))
    once = collapse_ties(df, "distinct")
    twice = collapse_ties(once, "distinct")
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(set(with_total(spark.createDataFrame(rows, SCHEMA)).collect()))


@SETTINGS
@given(rows=records, parts=st.integers(min_value=1, max_value=6))
def test_keep_all_positions_permute_the_input(spark, rows, parts):
    df = with_total(spread_ties(spark.createDataFrame(rows, SCHEMA).repartition(parts)))
    pos = with_position(df, [*record_order(), F.col("_tie").asc()]).orderBy("pos").collect()
    assert [r.pos for r in pos] == list(range(1, len(rows) + 1))
    assert sorted((r.phone, r.up_flow, r.down_flow) for r in pos) == sorted(rows)
    keys = [(-r.total_flow, r.phone.encode("utf-8"), r.up_flow) for r in pos]
    assert keys == sorted(keys)


@SETTINGS
@given(rows=records)
def test_areas_cover_the_input_disjointly(spark, rows):
    df = assign_area(spark.createDataFrame(rows, SCHEMA))
    counts = {r.area: r["count"] for r in df.groupBy("area").count().collect()}
    assert set(counts) <= {0, 1, 2, 3, 4}
    assert sum(counts.values()) == len(rows)


# Made-up file contents: random lines, each ended by LF, CRLF or CR, with an
# optional byte-order mark and an optional missing final line ending.
line_text = st.text(
    alphabet=st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)), max_size=8
)
endings = st.sampled_from(["\n", "\r\n", "\r"])
files = st.lists(st.tuples(line_text, endings), min_size=1, max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(content=files, bom=st.booleans(), final=st.booleans())
def test_offset_reader_matches_spark_line_reader(spark, tmp_path_factory, content, bom, final):
    from hypothesis import assume

    from flowtally.sources.text import read_lines, read_lines_with_offsets

    # a CR ending followed by an empty line ending in LF would read as one CRLF
    assume(not any(e == "\r" and nt == "" and ne == "\n" for (_, e), (nt, ne) in zip(content, content[1:])))
    root = tmp_path_factory.mktemp("lines")
    body = b"".join(t.encode("utf-8") + e.encode() for t, e in content)
    if not final and content[-1][0]:
        body = body[: -len(content[-1][1])]
    data = (b"\xef\xbb\xbf" if bom else b"") + body
    (root / "f.txt").write_bytes(data)
    with_offsets = read_lines_with_offsets(spark, str(root)).collect()
    plain = read_lines(spark, str(root)).collect()
    assert sorted(r.value for r in with_offsets) == sorted(r.value for r in plain)
    expected, pos = [], 0
    for i, (text, ending) in enumerate(content):
        expected.append((pos, text))
        pos += len(text.encode("utf-8")) + len(ending.encode())
        if bom and i == 0:
            pos += 3
    assert sorted((r.line_offset, r.value) for r in with_offsets) == expected
