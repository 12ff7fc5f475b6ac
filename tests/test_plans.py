"""Physical plans have the shapes the operators promise."""

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from vidcat.plans import raw_lines, reports, responses


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_uses_take_ordered(spark):
    p = _plan(reports.top_viewed_videos(spark, sf_dir("sf0.001")))
    assert "TakeOrderedAndProject" in p


def test_per_group_top_k_limits_before_shuffle(spark):
    df = reports.top_videos_per_year(spark, sf_dir("sf0.001"))
    df.collect()
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in p


def test_clean_shuffles_once_and_prunes_columns(spark):
    df = reports.clean_videos(spark, sf_dir("sf0.001"))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert p.count("Exchange") == 1
    assert "ReadSchema: struct<value:string>" in p or "struct<value:string>" in p
    assert "partial_max" in p


def test_no_python_in_query_plans(spark):
    d = sf_dir("sf0.001")
    for fn in (reports.top_categories_by_avg_views, raw_lines.duplicate_audit, responses.build_video_table,
               raw_lines.median_views_by_category):
        p = _plan(fn(spark, d))
        assert "Python" not in p and "ArrowEval" not in p, fn.__name__


def test_category_dimension_is_broadcast(spark):
    df = responses.attach_category(spark, sf_dir("sf0.001"))
    df.collect()
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_duplicate_audit_scans_once(spark):
    p = _plan(raw_lines.duplicate_audit(spark, sf_dir("sf0.001")))
    assert p.count("FileScan") == 1 or p.count("Scan parquet") == 1
    assert "Expand" in p
