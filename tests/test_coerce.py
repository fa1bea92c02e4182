"""Raw day serials become timestamps; others become null."""

import datetime as dt

from pyspark.sql import functions as F

from kpiloom.functions.coerce import serial_to_datetime


def test_serials_out_of_range_are_null(spark):
    cells = ["45931.5", "0", "99999999999", "9" * 22, "-99999999999", "9" * 60, "x", None]
    rows = spark.createDataFrame([(cell,) for cell in cells], "cell string")
    found = [row[0] for row in rows.select(serial_to_datetime(F.col("cell"))).collect()]
    assert found == [dt.datetime(2025, 10, 1, 12), dt.datetime(1899, 12, 30), *[None] * 6]
