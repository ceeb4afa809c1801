"""Loading extracts and the refresh stages: edge-case rows, failures, reruns and layout."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from blotter.sinks.writers import publish_staged

# Hand-written extract rows (made up for the test): midnight, noon, a leap day,
# a daylight-saving gap, a year boundary, null keys, case-distinct types, a
# repeated row and a Year that disagrees with Date.
EDGE_CSV = """1,C1,01/01/2020 12:00:00 AM,B1,0486,THEFT,"SAID ""HI"", LEFT",STREET,true,false,0111,001,4,32,08B,1100001,1800001,2020,01/02/2020 01:00:00 PM,41.5,-87.5,"(41.5, -87.5)"
2,C2,01/01/2020 12:00:00 PM,B1,0486,THEFT,D,STREET,false,false,0111,001,4,32,06,,,2020,,,,
2,C2,01/01/2020 12:00:00 PM,B1,0486,THEFT,D,STREET,false,false,0111,001,4,32,06,,,2020,,,,
3,C3,02/29/2020 11:59:59 PM,B2,031A,BATTERY,D,HOME,false,true,0222,002,5,33,04B,,,2020,,,,
4,C4,03/14/2021 02:30:00 AM,B3,0820,theft,D,SHOP,false,false,0333,003,6,34,06,,,2021,,,,
5,C5,12/31/2020 11:59:59 PM,B4,0820,,D,SHOP,false,false,0333,003,6,34,06,,,2021,,,,
6,C6,,B5,0820,BATTERY,D,SHOP,false,false,0333,003,6,34,06,,,2021,,,,
"""


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _as_dict(df, key, value="count"):
    return {r[key]: r[value] for r in df.collect()}


def test_staged_publish_keeps_old_version_after_failed_write(spark, scratch):
    good = spark.createDataFrame([("THEFT", 2)], "Primary_Type string, count bigint")
    publish_staged(spark, good, scratch, "staged_result_test")
    bad = spark.createDataFrame([("x",)], "v string").select(
        F.col("v").alias("Primary_Type"), F.raise_error(F.lit("boom")).cast("bigint").alias("count")
    )
    with pytest.raises(Exception):
        publish_staged(spark, bad, scratch, "staged_result_test")
    assert [tuple(r) for r in spark.table("staged_result_test").collect()] == [("THEFT", 2)]
