"""Plan shape: filters and column pruning reach the scans, nothing runs in Python, results ignore partitioning."""

from pyspark.sql import functions as F

from rankfolio.operators.adjust import adjusted_daily
from rankfolio.plans import module, reports
from rankfolio.plans.notebook import NotebookParams
from rankfolio.sources.landed import read_landed
from tests.compare import differences


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_plan(spark, sf001):
    for df in (reports.portfolio_performance_a(spark, sf001), module.reversal_backtest(spark, sf001),
               reports.long_short_weights(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_results_ignore_partition_counts(spark, sf001):
    base = [tuple(r) for r in reports.portfolio_performance_a(spark, sf001).collect()]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = [tuple(r) for r in reports.portfolio_performance_a(
            spark, sf001, NotebookParams(rank_partitions=5)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert differences(base, other) == []


def test_later_data_leaves_earlier_weights_unchanged(spark, sf001):
    full = reports.band_weights_asc(spark, sf001).where(F.col("month") <= "2010-12-31")
    daily = read_landed(spark, sf001, "security_daily").where(F.col("date") <= "2010-12-31")
    from rankfolio.operators.adjust import adjusted_daily
    from rankfolio.plans.notebook import NotebookBacktest

    cut = adjusted_daily(daily, read_landed(spark, sf001, "delistings"))
    early = NotebookBacktest(cut, NotebookParams()).weights()
    assert differences([tuple(r) for r in full.collect()], [tuple(r) for r in early.collect()]) == []


def test_copies_collapse_before_the_daily_shuffle(spark, sf001):
    from rankfolio.operators.adjust import main_exchange_rows

    plan = _plan(main_exchange_rows(read_landed(spark, sf001, "security_daily")))
    before_exchange = plan[plan.index("Exchange hashpartitioning(asset_id"):]
    assert "HashAggregate" in before_exchange and "partial_first" in before_exchange
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


def test_dense_panel_reads_the_bars_once(spark, sf001):
    plan = _plan(module.monthly_panel_b(spark, sf001))
    assert "price_bars" not in plan  # all branches read the written period sums


def test_a_block_of_copies_counts_once(spark, sf001):
    from rankfolio.operators.adjust import main_exchange_rows

    daily = read_landed(spark, sf001, "security_daily")
    hot = daily.where(F.col("exchange_code") == 1).limit(1)
    # a third of the input is copies of one row
    copies = hot.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(daily.count() // 2)))).drop("_n")
    deduped = main_exchange_rows(daily.unionByName(copies))
    assert deduped.count() == main_exchange_rows(daily).count()


def test_full_history_birth_makes_assets_eligible_sooner(spark, sf001):
    late = reports.eligible_assets_a(spark, sf001, NotebookParams(time_start="2000-01-01"))
    full = reports.eligible_assets_a(spark, sf001, NotebookParams(time_start="2000-01-01", birth_from_full_history=True))
    assert full.agg(F.min("month")).first()[0] <= late.agg(F.min("month")).first()[0]
    assert full.count() >= late.count()
