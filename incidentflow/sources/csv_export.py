"""Parsing CSV export files, read from a folder or from a table of text lines.

Each file's lines, in line order and joined by line feeds, form one UTF-8 CSV
document. A field is quoted only when it starts with a double quote; it then
runs to the next lone quote (a doubled quote stands for one) and may span line
breaks. Elsewhere quotes are literal. Empty lines between records are skipped.
The first record is the header, and later records bind to columns by header
name.

Whether a line starts inside a quoted field depends on every earlier line of
its file. Each line is therefore summarised as a two-state transition ("ends
inside a quote if it starts outside / inside"), which is either a constant, the
identity or a flip; the state at any line is the value of the last constant
before it, flipped once per flip since. This is a prefix computation, done per
fixed-size chunk of lines and folded over a small per-chunk table, so no single
task has to hold a whole file. Only records that really span lines are
regrouped; single-line records never leave their partition. Spark's own CSV
parser then splits each record. The line states and the parsed records are each
checkpointed once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import FIELDS
from ..session import checkpoint_root

CHUNK_LINES = 1_000_000

_QUOTED_CLOSED = r'"(?:[^"]++|"")*+"'
_QUOTED_OPEN = r'"(?:[^"]++|"")*+\z'
_FIELD = rf'(?:{_QUOTED_CLOSED}[^,]*+|[^",][^,]*+|(?=,|\z))'
_BODY = r'(?:[^"]++|"")*+'
# A line that starts between fields and leaves a quoted field open at its end.
_OPENS_FROM_OUTSIDE = rf"^(?:{_FIELD},)*+{_QUOTED_OPEN}"
# A line that starts inside a quoted field and ends inside one (the same or a later one).
_OPEN_FROM_INSIDE = rf'^{_BODY}\z|^{_BODY}"[^,]*+(?:,{_FIELD})*+,{_QUOTED_OPEN}'
# One field after a comma, for extracting every field of a record prefixed with a comma.
_FIELD_AFTER_COMMA = rf',({_QUOTED_CLOSED}[^,]*+|{_QUOTED_OPEN}|[^,]*+)'
_QUOTED_PARTS = r'(?s)^"((?:[^"]++|"")*+)"(.*)\z'
# True for every record with text between a closing quote and the next comma, and for some others.
_MAYBE_TEXT_AFTER_QUOTE = r'[^,]"[^,"]'
# Marks the end of a record for Spark's parser.
_END = "\x02\x03"


def _odd(n: Column) -> Column:
    return (n % 2) == 1


def _start_states(df: DataFrame, part: list[str], order: str, start: Column) -> DataFrame:
    """Add ``in_quote``: the state before each row, from its transition columns.

    ``df`` carries ``is_const``, ``const_val`` and ``is_flip`` per row; ``start``
    is the state before the first row of each ``part``.
    """
    before = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_flips", F.coalesce(F.sum(F.col("is_flip").cast("int")).over(before), F.lit(0)))
    last_const = F.last(F.when(F.col("is_const"), F.struct(F.col("const_val").alias("v"), F.col("_flips").alias("f"))), True)
    df = df.withColumn("_lc", last_const.over(before))
    state = F.when(F.col("_lc").isNull(), start != _odd(F.col("_flips"))).otherwise(
        F.col("_lc.v") != _odd(F.col("_flips") - F.col("_lc.f"))
    )
    return df.withColumn("in_quote", state).drop("_flips", "_lc")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repaired(record: Column) -> Column:
    """The record with the closing quote of each field behind any text that follows it, as Spark's parser needs it."""

    def requoted(field: Column) -> Column:
        text, after = F.regexp_extract(field, _QUOTED_PARTS, 1), F.regexp_extract(field, _QUOTED_PARTS, 2)
        return F.when(after == "", field).otherwise(F.concat(F.lit('"'), text, F.replace(after, F.lit('"'), F.lit('""')), F.lit('"')))

    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), F.lit(1))
    return F.when(record.rlike(_MAYBE_TEXT_AFTER_QUOTE), F.array_join(F.transform(fields, requoted), ",")).otherwise(record)


def parse_fields(record: Column, width: int) -> Column:
    """The first ``width`` fields of a CSV record as an array of text, null where the record has fewer.

    Spark's parser returns null for an empty field as well, so a mark after the last field tells where a record
    ends. A quote that never closes takes the mark into its field.
    """
    schema = ", ".join(f"f{i} string" for i in range(width + 1))
    options = {"escape": '"', "emptyValue": "", "multiLine": "true", "unescapedQuoteHandling": "STOP_AT_DELIMITER"}
    parsed = F.from_csv(F.concat(_repaired(record), F.lit(f",{_END}")), schema, options)

    def up_to_end(fields: Column) -> Column:
        marked = F.get(F.filter(fields, lambda field: field.endswith(_END)), F.lit(0))
        end = F.coalesce(F.array_position(fields, marked) - F.when(marked == _END, 1).otherwise(0), F.lit(width))
        text = lambda field: F.regexp_replace(F.coalesce(field, F.lit("")), f",{_END}\\z", "")
        return _once(end, lambda end: F.slice(F.transform(fields, lambda field, i: F.when(i < end, text(field))), 1, width))

    return _once(_once(parsed, lambda row: F.array(*[row[f"f{i}"] for i in range(width + 1)])), up_to_end)


def export_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """The CSV records of export files given as lines: file_name, line_no (first line), record text."""
    text = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line"))
    base = lines.select("file_name", "line_no", text.alias("line")).withColumn(
        "chunk", F.floor((F.col("line_no") - 1) / chunk_lines)
    )
    out_open = F.col("line").rlike(_OPENS_FROM_OUTSIDE)
    in_open = F.col("line").rlike(_OPEN_FROM_INSIDE)
    base = base.select(
        "*",
        out_open.alias("out_open"),
        in_open.alias("in_open"),
    ).select(
        "*",
        (F.col("out_open") == F.col("in_open")).alias("is_const"),
        F.col("out_open").alias("const_val"),
        (F.col("out_open") & ~F.col("in_open")).alias("is_flip"),
    )

    # States within each chunk, for either state before the chunk.
    before = Window.partitionBy("file_name", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    base = base.withColumn("_flips", F.coalesce(F.sum(F.col("is_flip").cast("int")).over(before), F.lit(0)))
    last_const = F.last(F.when(F.col("is_const"), F.struct(F.col("const_val").alias("v"), F.col("_flips").alias("f"))), True)
    base = base.withColumn("_lc", last_const.over(before))

    def state_from(start: bool) -> Column:
        return F.when(F.col("_lc").isNull(), F.lit(start) != _odd(F.col("_flips"))).otherwise(
            F.col("_lc.v") != _odd(F.col("_flips") - F.col("_lc.f"))
        )

    base = base.withColumn("if_out", state_from(False)).withColumn("if_in", state_from(True))

    def end_state(state: Column) -> Column:
        return F.when(state, F.col("in_open")).otherwise(F.col("out_open"))

    # Each chunk as one transition (its last line's end state), then the state before each chunk.
    summary = (
        base.groupBy("file_name", "chunk")
        .agg(F.max_by(F.struct(end_state(F.col("if_out")).alias("o"), end_state(F.col("if_in")).alias("i")), F.col("line_no")).alias("e"))
        .select(
            "file_name",
            "chunk",
            (F.col("e.o") == F.col("e.i")).alias("is_const"),
            F.col("e.o").alias("const_val"),
            (F.col("e.o") & ~F.col("e.i")).alias("is_flip"),
        )
    )
    chunk_states = _start_states(summary, ["file_name"], "chunk", F.lit(False)).select(
        "file_name", "chunk", F.col("in_quote").alias("chunk_start")
    )
    lines_state = base.join(chunk_states, ["file_name", "chunk"]).withColumn(
        "in_quote", F.when(F.col("chunk_start"), F.col("if_in")).otherwise(F.col("if_out"))
    )
    lines_state = lines_state.withColumn("ends_in_quote", end_state(F.col("in_quote")))
    # Several branches below read the line states; checkpointing them once to the
    # shared checkpoint folder keeps Spark from recomputing the scan and the
    # windows for each branch, and fixes them if a task is retried.
    checkpoint_root(lines.sparkSession)
    lines_state = lines_state.select("file_name", "chunk", "line_no", "line", "in_quote", "ends_in_quote").checkpoint()
    starts = ~F.col("in_quote") & (F.col("line") != F.lit(""))
    single = lines_state.where(starts & ~F.col("ends_in_quote")).select("file_name", "line_no", F.col("line").alias("record"))

    # Records that span lines: find each continuation line's first line, then regroup.
    spanning = lines_state.where((starts & F.col("ends_in_quote")) | F.col("in_quote")).select(
        "file_name", "chunk", "line_no", "line", starts.alias("is_start")
    )
    chunk_last_start = spanning.groupBy("file_name", "chunk").agg(
        F.max(F.when(F.col("is_start"), F.col("line_no"))).alias("last_start")
    )
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_last_start.select("file_name", "chunk", F.max("last_start").over(earlier).alias("carried_start"))
    upto = Window.partitionBy("file_name", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    owned = spanning.join(carried, ["file_name", "chunk"]).withColumn(
        "first_line", F.coalesce(F.max(F.when(F.col("is_start"), F.col("line_no"))).over(upto), F.col("carried_start"))
    )
    multi = (
        owned.where(F.col("first_line").isNotNull())
        .groupBy("file_name", F.col("first_line").alias("line_no"))
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
        .select("file_name", "line_no", F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("record"))
    )
    return single.unionByName(multi)


def csv_scan(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """One text row per CSV record of each export file, bound to the 22 columns by header name.

    Columns: file_name, line_no (the record's first line) and the 22 lower-case
    field names. An empty field is ``""``; a field a short record lacks is null.
    """
    records = export_records(lines, chunk_lines)
    headers = records.groupBy("file_name").agg(F.min("line_no").alias("header_line"), F.min_by("record", "line_no").alias("header"))
    headers = headers.checkpoint()  # a row for each file
    # A record has at most one field more than it has commas; fields beyond the header are not needed.
    commas = F.length("header") - F.length(F.replace("header", F.lit(",")))
    width = (headers.agg(F.max(commas)).first()[0] or 0) + 1
    headers = headers.select("file_name", "header_line", parse_fields(F.col("header"), width).alias("header"))
    body = records.join(headers, "file_name").where(F.col("line_no") != F.col("header_line"))
    # Checkpointed, or each column picked below would parse the record again.
    body = body.select("file_name", "line_no", "header", parse_fields(F.col("record"), width).alias("fields")).checkpoint()
    out = [F.col("file_name"), F.col("line_no")]
    for f in FIELDS:
        pos = F.array_position("header", F.lit(f.message_name)).cast("int")
        out.append(F.when(pos > 0, F.try_element_at("fields", pos)).alias(f.csv_name))
    return body.select(*out)


def number_lines(text: DataFrame) -> DataFrame:
    """file_name (the path), line_no (from 1) and line of rows that Spark's text source has read.

    A large file is read in blocks by several tasks. Lines are numbered within their block, and only the
    blocks' line counts are added up across tasks, so the lines themselves are not shuffled.
    """
    rows = text.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")
    )
    blocks = rows.groupBy("file_name", "block").agg(F.min("row").alias("first_row"), F.count("*").alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_name", "block", "first_row", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    line_no = F.col("row") - F.col("first_row") + F.col("before") + 1
    return rows.join(starts, ["file_name", "block"]).select("file_name", line_no.alias("line_no"), "line")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """The records of all headed CSV files under a path, as ``csv_scan`` returns them.

    Lines may end in any of the usual line breaks; one inside a quoted field is kept as a line feed.
    """
    return csv_scan(number_lines(spark.read.option("recursiveFileLookup", "true").text(path)))
