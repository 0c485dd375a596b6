"""CSV files whose layouts differ: membership lists and files named by code."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T
from tickwise.sources.membership_store import read_membership_csv

PAIR = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType())])


def put(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_membership_lists(spark, tmp_path):
    put(tmp_path / "board/1.csv", "code,sec_name,sector\n 000001.sz ,平安 ,主板\n000001.SZ,平安 ,主板\n000001.SZ,ＳＴ平安,主板\n")
    put(tmp_path / "board/2.csv", 'note,sector,code,sec_name\nx,主板,000002.SZ,\nx,主板,000002.SZ,""\n')
    index = put(tmp_path / "index.csv", "sector,sec_name,code\n综合,平安,000001.SZ\n")
    found = read_membership_csv(spark, {"board": str(tmp_path / "board"), "index": index})
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("000001.SZ", "平安 ", "主板", "board"), ("000001.SZ", "ＳＴ平安", "主板", "board"),
        ("000002.SZ", None, "主板", "board"), ("000002.SZ", "", "主板", "board"), ("000001.SZ", "平安", "综合", "index"),
    ], key=str)
