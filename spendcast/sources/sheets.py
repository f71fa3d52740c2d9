"""Spreadsheet pastes to string tables, and their data-quality report.

Pasted text arrives as one row per line (``pasted_lines``). A sheet is created by a paste
whose line 0 is a tab-separated header; later pastes append headerless lines by position.
Cells are split on tabs with no quoting, so every cell is kept exactly as text: quotes,
spaces and empty cells are values, never NULL. Lines whose cell count differs from the
sheet's column count are rejected and reported; so are append pastes for a sheet that was
never created or that predate its creation.

Sheets are stored in long form, one row per (line, column), sorted by sheet: one job writes any
number of sheets with any headers. Each sheet is also defined in the catalog as ``sheet_<id>``, an
all-string table with the columns of its header; no sheet needs a job of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcast.operators.joins import broadcast_if_small
from spendcast.sources.sinks import replace_table
from spendcast.sources.tables import ensure_rdd_checkpoint_dir, path_exists, read_table, source_tag, table_location

CELL_SCHEMA = ["sheet_id", "paste_id", "line_no", "col_pos", "col_name", "value"]


def _strip_one_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def clean_lines(pasted: DataFrame) -> DataFrame:
    """Pasted lines with repeated deliveries of a (paste, line) removed and one trailing CR cut."""
    # Rows sharing (paste_id, line_no) are exact copies, so a hash distinct keeps one.
    lines = pasted.distinct()
    return lines.withColumn("line", _strip_one_cr(F.col("line")))


def _pastes(lines: DataFrame) -> DataFrame:
    """One row per paste: sheet, action and the time it was pasted."""
    return lines.groupBy("sheet_id", "paste_id", "action").agg(F.min("pasted_at").alias("pasted_at"))


def creating_pastes(lines: DataFrame) -> DataFrame:
    """Per sheet, the create paste with the earliest (pasted_at, paste_id)."""
    creates = _pastes(lines).where(F.col("action") == "create")
    first = creates.groupBy("sheet_id").agg(
        F.min_by(F.struct("paste_id", "pasted_at"), F.struct("pasted_at", "paste_id")).alias("c")
    )
    return first.select("sheet_id", F.col("c.paste_id").alias("paste_id"), F.col("c.pasted_at").alias("created_at"))


def headers(lines: DataFrame, created: DataFrame) -> DataFrame:
    """Column names per sheet: ``(sheet_id, col_pos, col_name)`` from line 0 of its create paste."""
    head = lines.join(created.select("paste_id"), "paste_id").where(F.col("line_no") == 0)
    return head.select("sheet_id", F.posexplode(F.split("line", "\t", -1)).alias("p", "col_name")).select(
        "sheet_id", (F.col("p") + 1).cast("int").alias("col_pos"), "col_name")


def _column_counts(head: DataFrame) -> DataFrame:
    return head.groupBy("sheet_id").agg(F.count(F.lit(1)).cast("int").alias("n_cols"))


def _small_side(df: DataFrame) -> DataFrame:
    """Headers and column counts are one row per sheet (column): broadcast when a count allows,
    so the lines of a very large sheet never meet in one task."""
    return broadcast_if_small(df)


def _check_cells(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Split lines into cells and mark those whose count differs from the sheet's columns."""
    cells = lines.withColumn("cells", F.split("line", "\t", -1))
    checked = cells.join(_small_side(counts), "sheet_id", "left")
    reason = (F.when(F.col("n_cols").isNull(), F.lit("sheet has no header line"))
              .when(F.size("cells") != F.col("n_cols"),
                    F.format_string("%d cells, expected %d", F.size("cells"), F.col("n_cols"))))
    return checked.withColumn("reason", reason)


def _explode(accepted: DataFrame, head: DataFrame) -> DataFrame:
    cells = accepted.select("sheet_id", "paste_id", "line_no",
                            F.posexplode("cells").alias("p", "value")).withColumn(
        "col_pos", (F.col("p") + 1).cast("int"))
    return cells.join(_small_side(head), ["sheet_id", "col_pos"]).select(*CELL_SCHEMA)


def created_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Checked data lines of each sheet's create paste, its header, and the creating pastes."""
    created = creating_pastes(lines)
    ensure_rdd_checkpoint_dir(lines.sparkSession)
    head = headers(lines, created).checkpoint()  # reused by every later step; computed once
    body = lines.join(created.select("paste_id"), "paste_id").where(F.col("line_no") > 0)
    return _check_cells(body, _column_counts(head)), head, created


def appended_lines(lines: DataFrame, created: DataFrame, head: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Checked lines of append pastes, and the append pastes rejected whole (with the reason)."""
    appends = _pastes(lines).where(F.col("action") == "append")
    matched = appends.join(created.select("sheet_id", "created_at"), "sheet_id", "left")
    paste_reason = (F.when(F.col("created_at").isNull(), F.lit("sheet was never created"))
                    .when(F.col("pasted_at") < F.col("created_at"), F.lit("pasted before the sheet was created")))
    judged = matched.withColumn("reason", paste_reason)
    rejected_pastes = judged.where(F.col("reason").isNotNull()).select("sheet_id", "paste_id", "pasted_at", "reason")
    good = judged.where(F.col("reason").isNull()).select("paste_id")
    body = lines.where(F.col("action") == "append").join(good, "paste_id")
    return _check_cells(body, _column_counts(head)), rejected_pastes


def _rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("sheet_id", "paste_id", "line_no", "line", "reason")


def _clean_once(pasted: DataFrame) -> DataFrame:
    ensure_rdd_checkpoint_dir(pasted.sparkSession)
    return clean_lines(pasted).checkpoint()


def sheet_cells_after_create(pasted: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accepted cells of every sheet's create paste, its header, and the rejected lines."""
    lines = _clean_once(pasted)
    checked, head, _ = created_lines(lines)
    return _explode(checked.where(F.col("reason").isNull()), head), head, _rejected(checked)


def sheet_lines_after_append(pasted: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Accepted lines (created and appended), header, rejected lines and rejected pastes."""
    lines = _clean_once(pasted)
    checked_create, head, created = created_lines(lines)
    checked_append, rejected_pastes = appended_lines(lines, created, head)
    checked = checked_create.unionByName(checked_append)
    accepted = checked.where(F.col("reason").isNull())
    return accepted, head, _rejected(checked), rejected_pastes


def column_names(names: Iterable[str]) -> list[str]:
    """Header names made usable as column names: empty ones are numbered, repeated ones get a suffix."""
    used: set[str] = set()
    result = []
    for place, name in enumerate(names, 1):
        base = name or f"column_{place}"
        unique, copy = base, 1
        while unique.lower() in used:
            copy += 1
            unique = f"{base}_{copy}"
        used.add(unique.lower())
        result.append(unique)
    return result


def define_sheets(head: DataFrame, table: str, suffix: str = "") -> None:
    """Define ``sheet_<id><suffix>`` over the stored cells of ``table`` for every sheet of ``head``.

    ``stored_in`` of ``head`` names the column of ``table`` that holds a sheet column's cells. Headers
    are read a partition at a time. A definition runs no job but waits for the catalog, so several are made at once.
    """
    spark = head.sparkSession
    ordered = head.where(F.col("sheet_id").isNotNull()).orderBy("sheet_id", "col_pos")

    def definitions() -> Iterator[str]:
        for sheet_id, columns in groupby(ordered.toLocalIterator(), key=lambda r: r.sheet_id):
            columns = list(columns)
            quoted = [name.replace("`", "``") for name in column_names(c.col_name for c in columns)]
            cells = ", ".join(f"max(CASE WHEN col_pos = {c.col_pos} THEN {c.stored_in} END) AS `{name}`"
                              for c, name in zip(columns, quoted))
            yield (f"CREATE OR REPLACE VIEW sheet_{sheet_id}{suffix} AS SELECT {cells} FROM {table} "
                   f"WHERE sheet_id = {sheet_id} GROUP BY paste_id, line_no")

    waiting = definitions()
    with ThreadPoolExecutor(8) as pool:
        while some := list(islice(waiting, 1000)):
            list(pool.map(spark.sql, some))  # the list raises what a definition raised


def _cells_location(spark: SparkSession, source_dir: str, table: str) -> str:
    return f"{table_location(spark, table)}/{source_tag(source_dir)}"


def _store_cells(cells: DataFrame, head: DataFrame, source_dir: str, table: str, mode: str) -> DataFrame:
    """Write cells to the folder of their source, show it as ``table``, and define its sheets."""
    spark = cells.sparkSession
    location = _cells_location(spark, source_dir, table)
    cells.hint("rebalance", "sheet_id").sortWithinPartitions("sheet_id").write.mode(mode).parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=location, source="parquet", schema=cells.schema)
    define_sheets(head.withColumn("stored_in", F.lit("value")), table)
    return spark.table(table).select(*CELL_SCHEMA)


def sheet_create(spark: SparkSession, source_dir: str, *, table: str = "sheet_cells",
                 rejected_table: str = "sheet_rejected_lines") -> DataFrame:
    """Each sheet's create paste as string cells; rejected lines are kept with their reason."""
    cells, head, rejected = sheet_cells_after_create(read_table(spark, source_dir, "pasted_lines"))
    replace_table(rejected, rejected_table)
    return _store_cells(cells, head, source_dir, table, "overwrite")


def sheet_append(spark: SparkSession, source_dir: str, *, table: str = "sheet_cells",
                 rejected_lines_table: str = "sheet_rejected_lines",
                 rejected_pastes_table: str = "sheet_rejected_pastes") -> DataFrame:
    """All sheets after their append pastes; rejected lines and pastes are reported as tables.

    Only pastes that the table does not hold yet are written, so a second run adds nothing. Sheets
    that were not created before are created in the same write.
    """
    accepted, head, rejected_lines, rejected_pastes = sheet_lines_after_append(
        read_table(spark, source_dir, "pasted_lines"))
    replace_table(rejected_lines, rejected_lines_table)
    replace_table(rejected_pastes, rejected_pastes_table)
    location = _cells_location(spark, source_dir, table)
    if path_exists(spark, f"{location}/_SUCCESS"):
        stored = spark.read.parquet(location).select("paste_id").distinct().checkpoint()
        accepted = accepted.join(stored, "paste_id", "left_anti")
    return _store_cells(_explode(accepted, head), head, source_dir, table, "append")


def sheet_quality(accepted: DataFrame, head: DataFrame) -> DataFrame:
    """Per sheet and column: shape, duplicates, missing, distinct, top value, zeros and blanks.

    All cells are text, so ``missing`` and ``zeros`` are 0 ('0' is text, not the number 0).
    Two rows are duplicates when their lines are equal, since a line's cells are exactly its
    tab-separated parts.
    """
    shape = accepted.groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("line").alias("distinct_lines"))
    counts = _column_counts(head)
    cells = _explode(accepted, head)
    freq = cells.groupBy("sheet_id", "col_pos", "value").agg(F.count(F.lit(1)).alias("cnt"))
    per_col = freq.groupBy("sheet_id", "col_pos").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.min_by("value", F.struct(-F.col("cnt"), F.col("value"))).alias("top"),
        F.max("cnt").alias("freq"),
        F.coalesce(F.sum(F.when(F.col("value") == " ", F.col("cnt"))), F.lit(0)).alias("blanks"),
    )
    report = (head.join(counts, "sheet_id").join(shape, "sheet_id", "left")
              .join(per_col, ["sheet_id", "col_pos"], "left"))
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0))
    return report.select(
        "sheet_id", "col_pos", "col_name", n_rows.cast("bigint").alias("n_rows"), F.col("n_cols").cast("int"),
        (n_rows - F.coalesce(F.col("distinct_lines"), F.lit(0))).cast("bigint").alias("duplicate_rows"),
        F.lit(0).cast("bigint").alias("missing"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        "top", F.col("freq").cast("bigint"),
        F.lit(0).cast("bigint").alias("zeros"),
        F.coalesce("blanks", F.lit(0)).cast("bigint").alias("blanks"),
    )


def sheet_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-quality report per pasted sheet and column, over all accepted rows."""
    accepted, head, _, _ = sheet_lines_after_append(read_table(spark, source_dir, "pasted_lines"))
    return sheet_quality(accepted, head)


# An optional minus, digits plain or in comma groups of three without a needless leading zero, and decimals.
# \z is the very end; $ would also match before a final line feed or carriage return.
NUMBER = r"^-?(0|[1-9][0-9]*|[1-9][0-9]{0,2}(,[0-9]{3})+)([.][0-9]+)?\z"


def typed_cells(accepted: DataFrame, head: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cells with the type of their column, and the type of every sheet column.

    A column is a number column if it has cells that are not blank and all of these are numbers; one
    other cell makes it text. Lines that repeat their sheet's header are left out.
    """
    names = head.groupBy("sheet_id").agg(F.sort_array(F.collect_list(F.struct("col_pos", "col_name"))).alias("names"))
    lines = accepted.join(_small_side(names), "sheet_id").where(F.col("cells") != F.col("names.col_name")).drop("names")
    cells = _explode(lines, head).withColumn("trimmed", F.trim("value")).checkpoint()
    filled = F.col("trimmed") != ""
    types = cells.groupBy("sheet_id", "col_pos").agg(
        F.when(F.bool_and(F.when(filled, F.col("trimmed").rlike(NUMBER))), "number").otherwise("text").alias("col_type"))
    number = F.col("col_type") == "number"
    typed = cells.join(_small_side(types), ["sheet_id", "col_pos"]).select(
        "sheet_id", "paste_id", "line_no", "col_pos", "col_name", "col_type",
        F.when(number & filled, F.regexp_replace("trimmed", ",", "")).try_cast("double").alias("number_value"),
        F.when(~number, F.col("value")).alias("text_value"))
    return typed, head.join(types, ["sheet_id", "col_pos"], "left")


def sheet_typed_tables(spark: SparkSession, source_dir: str, *, table: str = "sheet_typed_cells") -> DataFrame:
    """All sheets with typed columns, each defined in the catalog as ``sheet_<id>_typed``."""
    accepted, head, _, _ = sheet_lines_after_append(read_table(spark, source_dir, "pasted_lines"))
    typed, columns = typed_cells(accepted, head)
    stored = replace_table(typed, table)
    stored_in = F.when(F.col("col_type") == "number", "number_value").otherwise("text_value")
    define_sheets(columns.withColumn("stored_in", stored_in), table, "_typed")
    return stored


_SHEET_LINES_SQL = """
WITH l AS (
  SELECT DISTINCT ON (paste_id, line_no) paste_id, line_no, sheet_id, action, pasted_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM pasted_lines),
p AS (SELECT sheet_id, paste_id, action, MIN(pasted_at) AS pasted_at FROM l GROUP BY 1, 2, 3),
c AS (SELECT sheet_id, paste_id, pasted_at AS created_at FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY sheet_id ORDER BY pasted_at, paste_id) AS r
        FROM p WHERE action = 'create') WHERE r = 1),
h AS (SELECT l.sheet_id, string_split(l.line, chr(9)) AS names
      FROM l JOIN c ON l.paste_id = c.paste_id WHERE l.line_no = 0),
created AS (SELECT l.sheet_id, l.paste_id, l.line_no, l.line
            FROM l JOIN c ON l.paste_id = c.paste_id WHERE l.line_no > 0),
appended AS (SELECT l.sheet_id, l.paste_id, l.line_no, l.line
             FROM l JOIN p ON l.paste_id = p.paste_id AND p.action = 'append'
             JOIN c ON p.sheet_id = c.sheet_id
             WHERE l.action = 'append' AND p.pasted_at >= c.created_at),
ok_created AS (
  SELECT x.*, string_split(x.line, chr(9)) AS cells, h.names FROM created x JOIN h ON x.sheet_id = h.sheet_id
  WHERE len(string_split(x.line, chr(9))) = len(h.names)),
ok_all AS (
  SELECT * FROM ok_created
  UNION ALL
  SELECT x.*, string_split(x.line, chr(9)) AS cells, h.names FROM appended x JOIN h ON x.sheet_id = h.sheet_id
  WHERE len(string_split(x.line, chr(9))) = len(h.names))
"""


def _cells_sql(source: str) -> str:
    return f"""
SELECT sheet_id, paste_id, line_no, CAST(i AS INTEGER) AS col_pos, names[i] AS col_name, cells[i] AS value
FROM (SELECT *, unnest(generate_series(1, len(cells))) AS i FROM {source})
"""


SHEET_CREATE_SQL = _SHEET_LINES_SQL + _cells_sql("ok_created")

SHEET_APPEND_SQL = _SHEET_LINES_SQL + _cells_sql("ok_all")

SHEET_QUALITY_REPORT_SQL = _SHEET_LINES_SQL + """,
cells AS (""" + _cells_sql("ok_all") + """),
shape AS (SELECT sheet_id, COUNT(*) AS n_rows, COUNT(DISTINCT line) AS d FROM ok_all GROUP BY 1),
freq AS (SELECT sheet_id, col_pos, value, COUNT(*) AS cnt FROM cells GROUP BY 1, 2, 3),
per_col AS (
  SELECT sheet_id, col_pos, COUNT(*) AS n_distinct, MAX(cnt) AS freq,
         arg_min(value, (-cnt, value)) AS top,
         COALESCE(SUM(cnt) FILTER (WHERE value = ' '), 0) AS blanks
  FROM freq GROUP BY 1, 2),
cols AS (SELECT sheet_id, CAST(i AS INTEGER) AS col_pos, names[i] AS col_name, CAST(len(names) AS INTEGER) AS n_cols
         FROM (SELECT *, unnest(generate_series(1, len(names))) AS i FROM h))
SELECT cols.sheet_id, cols.col_pos, cols.col_name, COALESCE(shape.n_rows, 0) AS n_rows, cols.n_cols,
       COALESCE(shape.n_rows - shape.d, 0) AS duplicate_rows, CAST(0 AS BIGINT) AS missing,
       COALESCE(per_col.n_distinct, 0) AS n_distinct, per_col.top, per_col.freq, CAST(0 AS BIGINT) AS zeros,
       COALESCE(per_col.blanks, 0) AS blanks
FROM cols LEFT JOIN shape ON cols.sheet_id = shape.sheet_id
LEFT JOIN per_col ON cols.sheet_id = per_col.sheet_id AND cols.col_pos = per_col.col_pos
"""

SHEET_TYPED_TABLES_SQL = _SHEET_LINES_SQL + """,
data AS (SELECT * FROM ok_all WHERE cells <> names),
cells AS (""" + _cells_sql("data") + """),
marked AS (SELECT *, trim(value, ' ') <> '' AS filled,
                  regexp_matches(trim(value, ' '), '""" + NUMBER + """') AS is_number FROM cells),
types AS (SELECT sheet_id, col_pos, CASE WHEN bool_and(is_number) FILTER (WHERE filled) THEN 'number' ELSE 'text' END AS col_type
          FROM marked GROUP BY 1, 2)
SELECT sheet_id, paste_id, line_no, col_pos, col_name, col_type,
       CASE WHEN col_type = 'number' AND filled THEN CAST(replace(trim(value, ' '), ',', '') AS DOUBLE) END AS number_value,
       CASE WHEN col_type = 'text' THEN value END AS text_value
FROM marked JOIN types USING (sheet_id, col_pos)
"""
