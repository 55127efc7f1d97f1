"""Code-label files of a statistical package: ``value NAME`` blocks of ``code = label`` lines.

The file arrives as rows of (file_name, line_no, line).  Comment state and block
membership are carried along each file's lines in chunks, so the parse is a few aggregates, bounded windows and joins rather than a
line-by-line loop, and no task holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import strip_text
from starforge.operators.keys import running_totals

# Characters stripped around codes and labels.
PAD = " \t"


def _unquote(col):
    """Drop a trailing ';', surrounding blanks and one pair of surrounding quotes;
    a doubled apostrophe inside becomes one."""
    t = strip_text(F.regexp_replace(strip_text(col, PAD), r";\s*$", ""), PAD)
    t = F.regexp_replace(t, r"^'(.*)'$", "$1")
    t = F.regexp_replace(t, r'^"(.*)"$', "$1")
    return strip_text(F.regexp_replace(t, "''", "'"), PAD)


def visible_text(lines: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """Add ``visible``: the line with /* */ comments removed, across line breaks.

    Comments do not nest, and marks are read from the left without overlap, so what a line does to the comment
    state depends on the state it starts in.  Most lines leave it as it is or set it; a line like ``/*/`` turns it
    round.  A line's starting state is therefore the one last set, turned round once for each such line since.
    Both are looked up within a chunk of lines, then at the ends of earlier chunks.
    """
    left_open = lambda text: F.regexp_replace(text, r"/\*.*?\*/", "").contains("/*")
    after_close = F.regexp_replace("line", r"^.*?\*/", "")
    from_outside = left_open(F.col("line"))
    from_inside = ~F.col("line").contains("*/") | left_open(after_close)
    staged = (lines.withColumn("__out", from_outside).withColumn("__in", from_inside)
              .withColumn("__turn", (F.col("__out") & ~F.col("__in")).cast("int")))
    staged = running_totals(staged, ["file_name"], "line_no", {"__turns": "__turn"}, chunk_rows, inclusive=False)
    odd = F.col("__turns") % 2 == 1
    # Set states are stored as they would be without the turns before them, so that states compare.
    staged = (staged.withColumn("__set", F.when(F.col("__out") == F.col("__in"), F.col("__out") != odd))
              .withColumn("__chunk", F.floor(F.col("line_no") / chunk_rows)))
    ends = staged.groupBy("file_name", "__chunk").agg(F.max_by("__set", F.when(F.col("__set").isNotNull(), F.col("line_no"))).alias("__end"))
    earlier = Window.partitionBy("file_name").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("__carried", F.last("__end", ignorenulls=True).over(earlier)).drop("__end")
    within = Window.partitionBy("file_name", "__chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("__last", F.last("__set", ignorenulls=True).over(within)).join(ends, ["file_name", "__chunk"])
    inside = F.coalesce("__last", "__carried", F.lit(False)) != odd
    start = F.when(inside, F.when(F.col("line").contains("*/"), after_close).otherwise(F.lit(""))).otherwise(F.col("line"))
    visible = F.regexp_replace(start, r"/\*.*?(\*/|$)", "")
    return staged.select(*lines.columns, visible.alias("visible"))


def parse_value_labels(lines: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """(format, code, label, line_no) for every entry of every ``value`` block.

    A block opens at a line whose first word is ``value``; the next word is the
    format.  Following ``code = label`` lines are entries until the first ';',
    which closes the block (a line holding only ';' adds nothing).

    Block numbers and semicolon counts are chunked running totals along each
    file's lines; every line then meets its block's opening line in one join, so
    no step holds a whole file.
    """
    v = visible_text(lines.select("file_name", "line_no", "line"), chunk_rows)
    fmt = F.regexp_extract("visible", r"^\s*(?i:value)\s+(\S+)", 1)
    v = (v.withColumn("__open", F.when(fmt != "", fmt))
          .withColumn("__is_open", F.col("__open").isNotNull().cast("int"))
          .withColumn("__semi", F.col("visible").contains(";").cast("int")))
    totals = running_totals(v, ["file_name"], "line_no", {"__block": "__is_open", "__semis": "__semi"},
                            chunk_rows, inclusive=True)
    openers = totals.where(F.col("__open").isNotNull()).select(
        "file_name", "__block", F.col("__open").alias("format"), F.col("__semis").alias("__semis_at_open"))
    entry = F.regexp_extract("visible", r"^([^=]*)=(.*)$", 0) != ""
    candidates = totals.where((F.col("__block") > 0) & F.col("__open").isNull() & entry)
    placed = candidates.join(openers, ["file_name", "__block"])
    # Semicolon lines after the opening line and before this one close the block.
    closed_before = (F.col("__semis") - F.col("__semi") - F.col("__semis_at_open")) > 0
    entries = placed.where(~closed_before)
    return entries.select(
        "format",
        _unquote(F.regexp_extract("visible", r"^([^=]*)=(.*)$", 1)).alias("code"),
        _unquote(F.regexp_extract("visible", r"^([^=]*)=(.*)$", 2)).alias("label"),
        F.col("line_no").cast("int").alias("line_no"))


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Raw label files as (file_name, line_no, line) rows, numbered within each file.

    Each file is read whole (``wholetext``) so that line numbers are exact; the
    split into lines and their numbering run on the executors.
    """
    files = spark.read.text(path, wholetext=True).withColumn("file_name", F.col("_metadata.file_path"))
    lines = files.select("file_name", F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
