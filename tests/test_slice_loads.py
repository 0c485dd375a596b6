"""Loading slice files: every file once, whatever happens in between."""

from __future__ import annotations

import pytest

from tests.conftest import spark_rows
from tickwise.sources import slice_loads

ROW = "2024-03-01,{code},1.5,NaN,3,2,2.5,{status},3,1\n"
HEADER = ",code,amt,chg,high,low,close,trade_status,limit_up_price,limit_flag\n"


def put(folder, name, text):
    path = folder / "run_1+2" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def names(df):
    return sorted(x.source_path for x in df.collect())


def test_each_file_is_loaded_once(spark, tmp_path):
    folder, table = tmp_path / "landing files", str(tmp_path / "table")
    put(folder, "000001.SZ_20240301_20240301.csv", HEADER + ROW.format(code=" 000001.sz", status='""') * 2)
    put(folder, "000002.SZ_20240301_20240301.csv", "code,,amt,chg,high,low,close,limit_flag,limit_up_price,trade_status\n000002.SZ,2024-03-01,,1,3,2,2.5,0,3,\n")
    put(folder, "000003.SZ_20240301_20240301.csv", "")
    put(folder, "notes.csv", "anything\n1\n")
    rows = sorted(spark_rows(slice_loads.load_slice_files(spark, str(folder), table)), key=str)
    assert [(x[0], x[2], x[3], x[7], x[9], x[10]) for x in rows] == [
        (" 000001.sz", 1.5, None, "", 1.0, "run_1+2/000001.SZ_20240301_20240301.csv"),
        (" 000001.sz", 1.5, None, "", 1.0, "run_1+2/000001.SZ_20240301_20240301.csv"),
        ("000002.SZ", None, 1.0, None, 0.0, "run_1+2/000002.SZ_20240301_20240301.csv"),
    ]
    assert names(slice_loads.load_slice_files(spark, str(folder), table)) == []
    put(folder, "000004.SZ_20240301_20240301.csv", HEADER + ROW.format(code="000004.SZ", status="x"))
    assert names(slice_loads.load_slice_files(spark, str(folder), table)) == ["run_1+2/000004.SZ_20240301_20240301.csv"]
    assert slice_loads.read_loaded_rows(spark, table).count() == 4


def test_a_repeated_run_loads_nothing_twice(spark, tmp_path, monkeypatch):
    folder, table = tmp_path / "landing", str(tmp_path / "table")
    for i in range(4):
        put(folder, f"00000{i}.SZ_20240301_20240301.csv", HEADER + ROW.format(code=f"00000{i}.SZ", status="x"))
    read, calls = slice_loads.read_landed_files, []

    def stops_after_writing(session, where, files):
        """The second batch stores its rows, then the run stops before it is noted as done."""
        calls.append(files)
        if len(calls) == 2:
            read(session, where, files).write.parquet(f"{table}/rows/load=1")
            raise RuntimeError("stopped")
        return read(session, where, files)

    monkeypatch.setattr(slice_loads, "read_landed_files", stops_after_writing)
    with pytest.raises(Exception, match="stopped"):
        slice_loads.load_slice_files(spark, str(folder), table, files_at_once=2)
    slice_loads.load_slice_files(spark, str(folder), table, files_at_once=2)
    assert [x.code for x in slice_loads.read_loaded_rows(spark, table).orderBy("code").collect()] == [f"00000{i}.SZ" for i in range(4)]


def test_files_of_all_layouts_are_opened_once(spark, tmp_path, monkeypatch):
    folder, read, scans = tmp_path / "landing%41", slice_loads.read_landed_files, []
    columns = HEADER.strip().split(",")
    for i in range(len(columns)):
        record = ["2024-03-01", f"00000{i}.SZ", "1", "2", "3", "4", "5", "x, y", "6", "0"]
        cells = [f'"{x}"' if "," in x else x for x in record[i:] + record[:i]]
        put(folder, f"00000{i}.SZ_20240301_20240301.csv", ",".join(columns[i:] + columns[:i]) + "\r\n" + ",".join(cells) + "\r\n")

    def counted(*args):
        rows = read(*args)
        scans.append(rows._jdf.queryExecution().optimizedPlan().collectLeaves().size())
        return rows

    monkeypatch.setattr(slice_loads, "read_landed_files", counted)
    rows = slice_loads.load_slice_files(spark, str(folder), str(tmp_path / "table")).orderBy("code").collect()
    assert [(x.code, x.close, x.trade_status, x.source_path) for x in rows] == [
        (f"00000{i}.SZ", 5.0, "x, y", f"run_1+2/00000{i}.SZ_20240301_20240301.csv") for i in range(len(columns))
    ]
    assert scans == [1]
