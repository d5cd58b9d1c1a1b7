import pytest


def test_proxy_counts_truncate_binary_products(spark):
    from pyspark.sql import functions as F
    from hexcast.operators.signals import proxy_counts
    row = spark.range(1).select(F.lit(4.0).alias("surge_abs_sum"), F.lit(10).alias("rows"))
    out = row.select(*proxy_counts()).first()
    # 10*4 + 5*10 = 90 requests; 90 * 0.7 in binary doubles is 62.99..., so 62 accepts.
    assert (out.requests, out.accepts) == (90, 62)
    assert (out.get_prices, out.ride_requests) == (140, 84)


def test_period_boundaries(spark):
    import datetime as dt
    from hexcast.functions.periods import period_start
    from pyspark.sql import functions as F
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 7, 7, 29, 900000, tzinfo=dt.timezone.utc),),
         (dt.datetime(2026, 3, 2, 7, 7, 30, tzinfo=dt.timezone.utc),),
         (dt.datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=dt.timezone.utc),)], "ts timestamp")
    got = [r.p for r in df.select(period_start(F.col("ts"), 450).alias("p")).collect()]
    assert got == [dt.datetime(2026, 3, 2, 7, 0), dt.datetime(2026, 3, 2, 7, 7, 30),
                   dt.datetime(1969, 12, 31, 23, 52, 30)]
