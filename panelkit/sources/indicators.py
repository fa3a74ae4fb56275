"""Parse delivered indicator exports that arrive one physical line per row.

Each export file has three preamble lines, then ``;``-separated records with
``"`` quoting (doubled quotes escape; quoted fields may hold ``;`` and line
breaks). The first record is the header. Where a record begins depends on the
quotes of all lines before it. Files are cut into blocks of lines that tasks scan
side by side; one row per block carries open quotes and records over to the next.

Output is long: one row per (record, column) with a numeric value, which is
the shape later profiling and pivoting steps want.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.text import NULL_TOKENS, null_if_token, parse_decimal_comma, strip_ws

PREAMBLE_LINES = 3
#: Lines of a file that one task scans at a time.
BLOCK_LINES = 20_000
# A semicolon and the field behind it: runs of plain or quoted text, each read once.
_FIELD = r';((?:[^";]++|"[^"]*+(?:"|\z))*+)'


def export_kind(name: str | Column) -> Column:
    """Export name up to its last underscore (``energie_climat_000.csv`` -> ``energie_climat``)."""
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_extract(c, r"^(.*)_[^_]*$", 1)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and turn doubled quotes into one."""
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.when(field.rlike(r'(?s)^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def records(lines: DataFrame, preamble: int = PREAMBLE_LINES, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Reassemble logical records: (export_name, rec_no, fields array), header included.

    Exact duplicate lines are dropped first. Empty records are not records. ``rec_no``
    is the number of a record's first line.
    """
    block = F.floor(F.col("line_no") / block_lines).alias("block")
    lines = (lines.select("export_name", block, "line_no", "line").repartition("export_name", "block")
             .dropDuplicates(["export_name", "block", "line_no"]))
    in_block = Window.partitionBy("export_name", "block").orderBy("line_no")
    in_file = Window.partitionBy("export_name").orderBy("line_no")
    tops = lines.select("export_name", "block", "line_no", F.row_number().over(in_block).alias("place")).filter(F.col("place") <= preamble)
    tops = tops.select("export_name", "line_no", F.row_number().over(in_file).alias("place")).filter(F.col("place") <= preamble)
    body = lines.join(tops.groupBy("export_name").agg(F.max("line_no").alias("top")), "export_name").filter(F.col("line_no") > F.col("top"))

    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    before = F.coalesce(F.sum(quotes).over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    scanned = body.select("export_name", "block", "line_no", "line", quotes.alias("quotes"), (before % 2).alias("parity"))

    # A block's last record start depends on whether a quote is open where the block begins, so keep both.
    last_start = [F.max(F.when(F.col("parity") == k, F.col("line_no"))).alias(f"last_{k}") for k in (0, 1)]
    blocks = scanned.groupBy("export_name", "block").agg(F.sum("quotes").alias("quotes"), *last_start)
    earlier = Window.partitionBy("export_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("export_name", "block", "last_0", "last_1", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).alias("open"))
    carried = carried.select("export_name", "block", "open", F.max(F.when(F.col("open") == 0, F.col("last_0")).otherwise(F.col("last_1"))).over(earlier).alias("running"))

    starts = F.when(F.col("parity") == F.col("open"), F.col("line_no"))
    numbered = scanned.join(carried, ["export_name", "block"]).select(
        "export_name", "line_no", "line", F.coalesce(F.max(starts).over(in_block.rowsBetween(Window.unboundedPreceding, 0)), F.col("running")).alias("rec_no"))
    grouped = numbered.groupBy("export_name", "rec_no").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_parts")
    )
    text = F.array_join(F.transform("_parts", lambda p: p["line"]), "\n")
    recs = grouped.select("export_name", "rec_no", text.alias("text")).filter(F.col("text") != "")
    fields = F.regexp_extract_all(F.concat(F.lit(";"), F.col("text")), F.lit(_FIELD), F.lit(1))
    return recs.select("export_name", "rec_no", F.transform(fields, unquote).alias("fields"))


def header_names(recs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One row per file and header position: raw header text, crosswalk match and clean name.

    ``clean`` is the crosswalk name when a row of the file's export kind has a
    (trimmed) variable equal to the raw text; otherwise ``unmatched_clean`` is
    the raw text lower-cased with white-space runs turned into ``_``.
    """
    first = recs.groupBy("export_name").agg(F.min("rec_no").alias("rec_no"))
    header = recs.join(first, ["export_name", "rec_no"]).select(
        "export_name", F.posexplode("fields").alias("_p", "raw")
    ).select("export_name", (F.col("_p") + 1).cast("int").alias("position"), "raw", export_kind("export_name").alias("export_kind"))
    cw = crosswalk.select(
        F.col("export_name").alias("export_kind"), strip_ws("variable").alias("raw"), F.col("clean_names").alias("_clean")
    ).dropDuplicates(["export_kind", "raw"])
    joined = header.join(cw, ["export_kind", "raw"], "left")
    return joined.select(
        "export_name",
        "export_kind",
        "position",
        "raw",
        F.col("_clean").isNotNull().alias("matched"),
        F.coalesce("_clean", F.col("raw")).alias("name"),
        F.coalesce("_clean", F.regexp_replace(F.lower("raw"), r"\s+", "_")).alias("clean"),
    )


def parse_exports(lines: DataFrame, crosswalk: DataFrame, code_name: str = "ninsee") -> DataFrame:
    """Long table (export_kind, ninsee, variable, value) of every data record and kept column.

    Values: empty text and the null tokens are null; a decimal comma is read
    as a point; text that is not a number is null.
    """
    recs = records(lines)
    names = header_names(recs, crosswalk)
    layout = names.groupBy("export_name").agg(
        F.min("export_kind").alias("export_kind"),
        F.max(F.when(F.col("name") == code_name, F.col("position"))).alias("_code_pos"),
        F.sort_array(F.collect_list(F.struct("position", "name"))).alias("_cols"),
    )
    first = recs.groupBy("export_name").agg(F.min("rec_no").alias("_hdr"))
    data = recs.join(first, "export_name").filter(F.col("rec_no") > F.col("_hdr"))
    # layout has one small row per file; the join attaches each file's column list to its records.
    j = data.join(layout, "export_name")
    code = F.when(F.col("_code_pos").isNotNull(), F.element_at("fields", F.col("_code_pos")))
    cells = j.select(
        "export_kind",
        strip_ws(code).alias(code_name),
        F.inline(
            F.transform(
                F.filter("_cols", lambda c: (c["name"] != code_name) & (c["name"] != "Drop")),
                lambda c: F.struct(
                    c["name"].alias("variable"),
                    F.when(F.size("fields") >= c["position"], F.element_at("fields", c["position"])).alias("_text"),
                ),
            )
        ),
    )
    value = parse_decimal_comma(null_if_token(F.col("_text"), NULL_TOKENS))
    return cells.select("export_kind", code_name, "variable", value.alias("value"))
