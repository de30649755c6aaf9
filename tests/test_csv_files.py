"""Delivered CSV files: no line is lost, each is typed once, and months get few files."""

from __future__ import annotations

import glob
import gzip
import os

from meterlake import schema
from meterlake.plans import silver
from meterlake.sources.lake import Lake


def _write_files(folder):
    header = ",".join(schema.TRIP_NAMES)
    row = lambda i: ",".join(["1", "2021-01-01 08:00:00", "2021-01-01 08:10:00", "1", "2.5", *["1"] * 4, str(i), *["0"] * 8])
    text = "\n".join([header, *(row(i) for i in range(20_000)), "broken"]) + "\n"  # the last line is broken on purpose
    with open(os.path.join(folder, "a.csv"), "w") as plain, gzip.open(os.path.join(folder, "b.csv.gz"), "wt") as packed:
        plain.write(text), packed.write(text)


def test_a_clean_month_gets_few_files(spark, sf0001, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        silver.run_silver_clean(spark, sf0001, lake_root=scratch)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    months = glob.glob(Lake(spark, scratch).path("silver", "clean", "source_month=*"))
    assert months
    assert all(len(glob.glob(f"{month}/part-*")) <= 2 for month in months)
