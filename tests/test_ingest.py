"""Monthly ingest and archives: nothing loads twice, corrected files replace their rows."""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import functions as F

from tabwright.plans.listings_ingest import load_files_once, stack_monthly
from tabwright.sources.archives import archive_files, scan_zip_csv
from tabwright.tables import read_table


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_corrected_and_new_files(spark, data_root, tmp_path):
    rows = stack_monthly(read_table(spark, os.path.join(data_root, "sf0.001"), "listings"))
    path, early = str(tmp_path / "stacked"), F.col("source_file").endswith("2018.csv")
    assert load_files_once(spark, rows.where("false"), path).count() == 0
    assert same_rows(load_files_once(spark, rows.where(early), path), rows.where(early))
    assert same_rows(load_files_once(spark, rows, path), rows)
    written = sorted(p.stat().st_mtime_ns for p in (tmp_path / "stacked").rglob("*.parquet"))
    assert same_rows(load_files_once(spark, rows, path), rows)
    assert written == sorted(p.stat().st_mtime_ns for p in (tmp_path / "stacked").rglob("*.parquet"))
    # A later delivery of one file has fewer rows, in other months, and a new price.
    fixed = rows.where("source_file = 'maio2019.csv' and id % 2 = 0").withColumn("price", F.lit("$7.00")).withColumn("mes", F.lit(1))
    assert same_rows(load_files_once(spark, fixed, path), rows.where("source_file != 'maio2019.csv'").unionByName(fixed))
    assert same_rows(load_files_once(spark, rows, path), rows)


def test_first_member_of_archives(spark, tmp_path):
    for name, members in (("a", {"x.csv": "n,m\n1,é\n2,\n", "y.csv": "n,m\n9,9\n"}), ("b", {}), ("c", {"z.csv": "m,n\nq,3\n"})):
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for member, text in members.items():
                archive.writestr(member, text)
        (tmp_path / f"{name}.zip").write_bytes(content.getvalue())
    got = scan_zip_csv(archive_files(spark, str(tmp_path / "*.zip")), {"number": "n", "mark": "m"}).collect()
    assert sorted((r["member"], r["number"], r["mark"], len(r["members"])) for r in got) == [
        ("x.csv", "1", "é", 2), ("x.csv", "2", None, 2), ("z.csv", "3", "q", 1)]
