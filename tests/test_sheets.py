"""Pasted sheets against expected-result SQL, and hand-made edge cases."""

import datetime as dt
import threading

import pytest
from support import assert_same_rows, data_dir, duck_rows

from spendcast.sources import sheets


@pytest.mark.parametrize("job,sql", [
    (sheets.sheet_create, sheets.SHEET_CREATE_SQL),
    (sheets.sheet_append, sheets.SHEET_APPEND_SQL),
    (sheets.sheet_quality_report, sheets.SHEET_QUALITY_REPORT_SQL),
    (sheets.sheet_typed_tables, sheets.SHEET_TYPED_TABLES_SQL),
], ids=["create", "append", "quality", "typed"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sheets_match_expected_sql(spark, job, sql, scale):
    source = data_dir(scale)
    cols, rows = duck_rows(source, sql)
    assert_same_rows(job(spark, source), cols, rows)


def test_edge_cases(spark):
    t0 = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 1, 2)
    earlier = dt.datetime(2023, 12, 1)
    # Made-up pastes: header line repeated as data, empty cell, one space, quotes, ragged line,
    # trailing carriage return, an append for a sheet never created and one dated too early.
    rows = [
        (1, 1, "create", t0, 0, "a\tb"),
        (1, 1, "create", t0, 1, "a\tb"),
        (1, 1, "create", t0, 2, "\t \r"),
        (1, 1, "create", t0, 2, "\t \r"),
        (1, 1, "create", t0, 3, "\"x\"\t'y'\tz"),
        (2, 1, "append", later, 0, "0\t0"),
        (3, 9, "append", later, 0, "p\tq"),
        (4, 1, "append", earlier, 0, "m\tn"),
    ]
    df = spark.createDataFrame(rows, "paste_id long, sheet_id long, action string, pasted_at timestamp, "
                                     "line_no int, line string")
    accepted, head, rejected_lines, rejected_pastes = sheets.sheet_lines_after_append(df)
    cells = {(r.paste_id, r.line_no, r.col_pos): r.value for r in sheets._explode(accepted, head).collect()}
    assert cells[(1, 1, 1)] == "a" and cells[(1, 2, 1)] == "" and cells[(1, 2, 2)] == " "
    assert cells[(2, 0, 1)] == "0"
    assert {(r.paste_id, r.line_no) for r in rejected_lines.collect()} == {(1, 3)}
    assert {r.paste_id for r in rejected_pastes.collect()} == {3, 4}
    report = {r.col_pos: r for r in sheets.sheet_quality(accepted, head).collect()}
    assert report[1].n_rows == 3 and report[1].zeros == 0 and report[2].blanks == 1


def test_sheets_are_tables_and_appends_add_only_new_pastes(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)
    # Made-up pastes; the second sheet has a repeated and an empty header name.
    create = [(1, 1, "create", day, 0, "a\tb"), (1, 1, "create", day, 1, "\t "), (1, 1, "create", day, 2, "x\ty"),
              (2, 2, "create", day, 0, "n`\tN`\t"), (2, 2, "create", day, 1, "1\t2\t3")]
    append = [(3, 1, "append", dt.datetime(2024, 1, 2), k, "0\t0") for k in range(2)]
    schema = "paste_id long, sheet_id long, action string, pasted_at timestamp, line_no int, line string"
    folder = f"{tmp_path}/pasted_lines.parquet"
    spark.createDataFrame(create, schema).write.parquet(folder)
    sheets.sheet_create(spark, str(tmp_path))
    first = spark.table("sheet_1")
    assert first.columns == ["a", "b"] and sorted(map(tuple, first.collect())) == [("", " "), ("x", "y")]
    assert spark.table("sheet_2").columns == ["n`", "N`_2", "column_3"]
    spark.createDataFrame(append, schema).write.mode("append").parquet(folder)
    for _ in range(2):
        assert sheets.sheet_append(spark, str(tmp_path)).count() == 11
        assert sorted(map(tuple, spark.table("sheet_1").collect())) == [("", " "), ("0", "0"), ("0", "0"), ("x", "y")]


def test_a_final_carriage_return_is_no_part_of_a_number(spark):
    t0 = dt.datetime(2024, 1, 1)
    # Made-up paste whose last cells end in a carriage return.
    pasted = spark.createDataFrame([(1, 1, "create", t0, i, line) for i, line in enumerate(["a\tb\tc", "1\t2\r\t3", "4\t5\t6"])],
                                   "paste_id long, sheet_id long, action string, pasted_at timestamp, line_no int, line string")
    accepted, head, _, _ = sheets.sheet_lines_after_append(pasted)
    typed, _ = sheets.typed_cells(accepted, head)
    assert {r.col_name: r.col_type for r in typed.collect()} == {"a": "number", "b": "text", "c": "number"}


def test_one_word_makes_a_column_text(spark):
    t0 = dt.datetime(2024, 1, 1)
    # Made-up paste: a number column with blanks, one with a leading zero, one without cells, the header again.
    lines = ["n\tcode\tnone", " 1,234.5 \t7\t", "-2\t007\t ", "n\tcode\tnone", "\t8\t"]
    pasted = spark.createDataFrame([(1, 1, "create", t0, i, line) for i, line in enumerate(lines)],
                                   "paste_id long, sheet_id long, action string, pasted_at timestamp, line_no int, line string")
    accepted, head, _, _ = sheets.sheet_lines_after_append(pasted)
    typed, columns = sheets.typed_cells(accepted, head)
    assert {r.col_name: r.col_type for r in columns.collect()} == {"n": "number", "code": "text", "none": "text"}
    rows = {(r.line_no, r.col_name): (r.number_value, r.text_value) for r in typed.collect()}
    assert len(rows) == 9 and rows[1, "n"] == (1234.5, None) and rows[4, "n"] == (None, None)
    assert rows[2, "code"] == (None, "007") and rows[2, "none"] == (None, " ")


def test_several_sheets_are_defined_at_once(spark, monkeypatch):
    head = spark.createDataFrame([(n, 1, f"name {n}", "value") for n in (701, 702)], "sheet_id long, col_pos int, col_name string, stored_in string")
    spark.createDataFrame([(701, 1, 1, 1, "x")], "sheet_id long, paste_id long, line_no int, col_pos int, value string").createOrReplaceTempView("some_cells")
    run, both = spark.sql, threading.Barrier(2, timeout=30)

    def sql(text):
        both.wait()  # passes only if a second definition is under way
        return run(text.replace("OR REPLACE VIEW", "OR REPLACE TEMP VIEW"))

    monkeypatch.setattr(spark, "sql", sql)
    sheets.define_sheets(head, "some_cells")
    assert spark.table("sheet_701").columns == ["name 701"] and spark.table("sheet_702").count() == 0
