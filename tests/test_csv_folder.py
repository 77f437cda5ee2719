"""A folder of CSV files with differently ordered and partial headers is
read by column name."""

from __future__ import annotations

import pytest

from tabwright.sources.csv import READ_OPTIONS, inferred_types, read_csv_folder, side_by_side, typed_by_content


def test_columns_matched_by_name(spark, tmp_path):
    # made-up monthly files: same columns in another order, one column missing
    (tmp_path / "abril2018.csv").write_text('id,price,room\n1,"$1,234.00",Entire\n2,$50.00,Private\n', encoding="utf-8")
    (tmp_path / "maio2018.csv").write_text('room,id,price\nShared,3,$10.00\n', encoding="utf-8")
    (tmp_path / "junho2018.csv").write_text('id,room\n4,"Quarto ""grande"""\n', encoding="utf-8")
    paths = [str(tmp_path / f) for f in ("abril2018.csv", "maio2018.csv", "junho2018.csv")]
    df = read_csv_folder(spark, paths, ["id", "price", "room"], types={"id": "bigint"})
    got = sorted(tuple(r) for r in df.select("id", "price", "room", "source_file").collect())
    assert got == [
        (1, "$1,234.00", "Entire", "abril2018.csv"),
        (2, "$50.00", "Private", "abril2018.csv"),
        (3, "$10.00", "Shared", "maio2018.csv"),
        (4, None, 'Quarto "grande"', "junho2018.csv"),
    ]


def test_empty_text_line_breaks_and_special_file_names(spark, tmp_path):
    folder = tmp_path / "março 100%+x"
    folder.mkdir()
    (folder / "maio 2018+é.csv").write_text('a,b\n"x\ny",\n"","é, ""q"""\n', encoding="utf-8")
    (folder / "junho.csv").write_text("b,a\n", encoding="utf-8")
    got = read_csv_folder(spark, [str(folder)], ["a", "b"]).collect()
    assert sorted(map(tuple, got)) == [("maio 2018+é.csv", "", 'é, "q"'), ("maio 2018+é.csv", "x\ny", None)]


def test_types_from_text(spark):
    cells = {
        "whole": (["1", "-2", "+3", "", None], "bigint"), "mixed": (["3", "3.0"], "double"), "large": (["9223372036854775808"], "double"),
        "decimal": (["1e5", ".5", "2.", "NaN", "-Infinity"], "double"), "flag": (["true", "FALSE"], "boolean"),
        "money": (["$1"], "string"), "late": (["1", "n/a"], "string"), "empty": (["", None], "string"), "spaced": ([" 1"], "string"),
        "both": (["true", "1"], "string"),
    }
    rows = [tuple(dict(enumerate(values)).get(i) for values, _ in cells.values()) for i in range(5)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cells))
    got = inferred_types(table).collect()
    assert [tuple(r) for r in got] == [(c, i, kind, sum(bool(v) for v in values)) for i, (c, (values, kind)) in enumerate(cells.items())]
    assert [r["whole"] for r in typed_by_content(table).collect()] == [1, -2, 3, None, None]
    assert typed_by_content(table, inferred_types(table)).dtypes == typed_by_content(table).dtypes == [(c, kind) for c, (_, kind) in cells.items()]
    assert {r["inferred_type"] for r in inferred_types(table.where("false")).collect()} == {"string"}


def test_rows_side_by_side_however_files_are_divided(spark, tmp_path):
    for name, lines in (("left", range(5000)), ("right", range(5000)), ("short", range(4))):
        (tmp_path / name).mkdir()
        cut = len(lines) // 3
        for part, some in enumerate((lines[:cut], lines[cut:])):
            (tmp_path / name / f"part-{part}.csv").write_text(name + "\n" + "".join(f"{name}{i}\n" for i in some), encoding="utf-8")

    def scan(name):
        return spark.read.options(**READ_OPTIONS).schema(f"{name} string").csv(str(tmp_path / name))

    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000b")
    try:
        assert scan("left").rdd.getNumPartitions() > 5
        got = side_by_side(scan("left"), scan("right")).collect()
        assert sorted((r["left"][4:], r["right"][5:]) for r in got) == sorted((str(i), str(i)) for i in range(5000))
        with pytest.raises(ValueError, match="5000 rows can't be matched with 4"):
            side_by_side(scan("left"), scan("short"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
