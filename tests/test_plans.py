"""Plan shapes that matter at scale."""

from golden import records
from tripmart.operators import landing_ops
from tripmart.plans import models
from tripmart.plans import queries as q


def _plan(df) -> str:
    """The physical plan; after execution, only the final adaptive plan."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_staging_and_fact_do_not_shuffle(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    for df in (q.stg_trips(spark, src), q.fct_trips(spark, src), q.stack_endpoints(spark, src)):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_month_filter_reaches_the_scan(spark, data_dir):
    df = q.tag_partition(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(file_month), EqualTo(file_month,202405)]" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = q.date_bounds(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<started_at:timestamp_ntz,file_month:string>" in plan


def test_daily_table_is_one_aggregation_and_a_broadcast_dimension(spark):
    landed = landing_ops.land_all_rows(records(spark))
    m = models.build_models(landed)
    agg = m["agg_daily_station"]
    agg.collect()
    final = _plan(agg)
    assert "BroadcastHashJoin" in final
    assert "SortMergeJoin" not in final
    assert "EvalPython" not in final


def test_station_dimension_has_no_python(spark, data_dir):
    df = q.dim_station(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_median_ranks_only_what_is_near_the_middle(spark):
    from tripmart.operators import aggregates

    # Made-up positions: one hot key and a few small ones.
    rows = [("hot", 40 + i / 1e5, -74 - i / 1e5) for i in range(2000)] + [("a", 1.0, 2.0), ("b", 3.0, 4.0)]
    df = spark.createDataFrame(rows, "station_id string, lat double, lng double")
    bins = df.groupBy("station_id", aggregates._bin("lat").alias("bin")).count()
    assert bins.where("station_id = 'hot'").agg({"count": "max"}).first()[0] <= 2
    med = aggregates.median_position(df)
    med.collect()
    plan = _plan(med)
    assert "ShuffledHashJoin" in plan and "SinglePartition" not in plan
    assert "percentile(" not in plan and "median(" not in plan


def test_calendar_gaps_need_no_window(spark, data_dir):
    df = q.find_date_gaps(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert "Window" not in plan
