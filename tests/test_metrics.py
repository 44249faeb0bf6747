"""Probe output normalization, one reading at a time.

The probe lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fleetlog import schemas
from fleetlog.operators import metrics as metric_ops

T = dt.datetime(2026, 3, 1, 10, 0, 0, 500000)
CPU = "%Cpu(s):  11.4 us,  0.7 sy,  0.0 ni,  87.9 id,  0.1 wa"
MEM = "Mem:           32012   14690   10388     112   1450   11288"
DF = "/dev/nvme0n1p2  250G  87G  163G  35% /"
UP = " 00:00:07 up 12 days,  3:41,  0 users,  load average: 1.58, 1.26, 0.95"


def _one(spark, cpu=CPU, mem=MEM, df=DF, ps=197, up=UP):
    rows = [("h1", T, cpu, mem, df, ps, up)]
    parsed = metric_ops.parse_samples(spark.createDataFrame(rows, schemas.METRIC_SAMPLES)).collect()
    return parsed[0]


def test_valid_sample(spark):
    r = _one(spark)
    assert r["reason"] is None
    assert r["cpu_usage"] == Decimal("12.10") and r["memory_usage"] == Decimal("45.00")
    assert (r["memory_total_mb"], r["memory_used_mb"], r["disk_total_gb"], r["disk_used_gb"]) == (32012, 14690, 250, 87)
    assert r["disk_usage"] == Decimal("35.00") and r["active_processes"] == 197 and r["load_average"] == Decimal("1.58")
    assert str(r["metric_timestamp"]) == "2026-03-01 10:00:00"


def test_idle_spelled_out(spark):
    assert _one(spark, cpu="%Cpu(s):  1.0 us, 0.0 ni, 90.5 idle, 0.0 wa")["cpu_usage"] == Decimal("9.50")


def test_reasons_in_order(spark):
    assert _one(spark, cpu=None, mem=None)["reason"] == "cpu"
    assert _one(spark, cpu="")["reason"] == "cpu"
    assert _one(spark, mem="Mem: 0 100 0")["reason"] == "memory"
    assert _one(spark, mem="Mem: 16000")["reason"] == "memory"
    assert _one(spark, df="/dev/sda1 2T 1T 1T 50% /")["reason"] == "disk"
    assert _one(spark, ps=None)["reason"] == "processes"
    assert _one(spark, up="up 3 days, load average: 100.00, 1.0, 1.0")["reason"] == "load"
    assert _one(spark, up="up 3 days")["reason"] == "load"


def test_copies_count_once(spark):
    rows = [("h1", T, CPU, MEM, DF, 197, UP)] * 3
    df = spark.createDataFrame(rows, schemas.METRIC_SAMPLES)
    assert metric_ops.normalize_metrics(df).count() == 1
