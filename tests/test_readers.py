"""Reading saved text and CSV exports, with the odd cells that tills and spreadsheets produce."""

from __future__ import annotations

import datetime

import pytest

from basketry.functions.text import list_literal, parse_collection_literal
from basketry.operators.baskets import build_baskets, encode_baskets
from basketry.sources.readers import read_till_lines, read_transactions


def test_long_lists_and_names_parse(spark):
    names = [f"item {i}" for i in range(20_000)]
    rows = spark.createDataFrame([(names,), (["x" * 10_000, "it's"],), (["a\\b", "say \"x\" it's"],)], "items array<string>")
    back = rows.select("items", parse_collection_literal(list_literal("items")).alias("back")).collect()
    assert all(r["items"] == r["back"] for r in back)


@pytest.mark.parametrize("text", ["['a'", "['a' 'b']", "['a',,'b']", "[a]", "['a\\']", "None", ""])
def test_broken_lists_give_null(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(parse_collection_literal("t")).first()[0] is None


def test_csv_export_is_read_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('Transaction,Item,date_time,till\n7,"Tea, ""green""",06-01-2025 07:03,A\n7, Cake ,,B\nx,,bad,C\n')
    rows = {tuple(r) for r in read_transactions(spark, str(tmp_path), "csv").select("transaction_id", "item", "date_time", "line_no").collect()}
    assert rows == {(7, 'Tea, "green"', datetime.datetime(2025, 1, 6, 7, 3), None), (7, " Cake ", None, None), (None, None, None, None)}
    assert build_baskets(read_till_lines(spark, str(tmp_path), "csv")).first()["items"] == ["Cake", 'Tea, "green"']


def test_csv_export_without_items_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Transaction,Article\n7,Tea\n")
    with pytest.raises(ValueError, match="item"):
        read_till_lines(spark, str(tmp_path), "csv")


def test_line_breaks_in_cells_need_multi_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text('item,transaction\n"Tea\nfor two",7\n')
    assert read_till_lines(spark, str(tmp_path), "csv", multi_line=True).first()["item"] == "Tea\nfor two"


def test_encoding_by_hand(spark):
    baskets = spark.createDataFrame([(1, ["b", "c"]), (2, []), (3, ["a"])], "basket_id long, items array<string>")
    assert {tuple(map(str, r)) for r in encode_baskets(baskets).collect()} == {("1", "[1, 2]", "3"), ("2", "[]", "3"), ("3", "[0]", "3")}
