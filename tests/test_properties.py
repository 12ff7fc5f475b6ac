"""Laws of the operators, and brute-force checks of queries that have no reference SQL."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from vidcat.functions import payloads
from vidcat.operators import approx as ap
from vidcat.operators import audit, components, crawl
from vidcat.operators.cleaning import clean_lines
from vidcat.operators.components import connected_components
from vidcat.plans import approx, crawl as crawl_plans, raw_lines, reports, responses
from vidcat.sources import tables


@pytest.fixture(scope="module")
def small():
    return sf_dir("sf0.01")


def test_cleaning_is_idempotent_through_its_tsv_form(spark, small):
    videos = reports.clean_videos(spark, small)
    again = clean_lines(raw_lines.export_videos_tsv(spark, small))
    assert videos.exceptAll(again).count() == 0 and again.exceptAll(videos).count() == 0
    assert videos.groupBy("video_id").count().filter("count > 1").count() == 0


def test_category_counts_sum_to_video_count(spark, small):
    total = reports.clean_videos(spark, small).count()
    assert reports.videos_per_category(spark, small).agg(F.sum("n_videos")).collect()[0][0] == total


def test_attached_plus_unknown_equals_items(spark, small):
    n_items = responses.flatten_video_responses(spark, small).count()
    n_att = responses.attach_category(spark, small).count()
    n_unk = responses.count_unknown_category(spark, small).collect()[0]["n_unknown"]
    assert n_att + n_unk == n_items


def test_quarantine_plus_accepted_is_input(spark, small):
    lines = tables.video_lines(spark, small)
    assert raw_lines.quarantine_bad_lines(spark, small).count() + raw_lines.lines_with_seven_fields(spark, small).count() == lines.count()


def test_positions_in_order_match_sorting(spark):
    rnd = random.Random(3)
    rows = [("hot", f"id{rnd.randrange(10**6):07d}") for _ in range(2000)] + [("cold", f"c{i}") for i in range(7)]
    df = spark.createDataFrame(rows, "f string, v string").repartition(5)
    got = crawl.positions_in_order(df, "f", "v").collect()
    by = defaultdict(list)
    for r in got:
        by[r["f"]].append((r["_pos"], r["v"]))
    for f, items in by.items():
        items.sort()
        assert [p for p, _ in items] == list(range(len(items)))
        assert [v for _, v in items] == sorted(v for g, v in rows if g == f)


def test_batches_cover_every_listed_id(spark, small):
    b = crawl_plans.batch_video_ids(spark, small)
    listed = responses.read_id_lists(spark, small).count()
    assert b.agg(F.sum("n_ids")).collect()[0][0] == listed
    assert b.filter("n_ids > 50").count() == 0


def _union_find_components(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in rows:
        for i in ids:
            find(i)
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {i: find(i) for i in parent}
    sizes = Counter(comp.values())
    return {i: (c, sizes[c]) for i, c in comp.items()}


def test_components_match_union_find(spark, small):
    got = {r["video_id"]: (r["component"], r["component_size"]) for r in crawl_plans.block_co_listing_components(spark, small).collect()}
    bodies = [r["body"] for r in tables.id_blocks(spark, small).select("body").collect()]
    rows = []
    for body in bodies:
        if body is None:
            continue
        pieces = body.split('"')
        if len(pieces) < 4:
            continue
        rows.append([t for t in pieces[3].split(";") if len(t) > 3])
    assert got == _union_find_components(rows)


def test_components_on_a_chain(spark):
    rows = [(i, f"n{i:03d}") for i in range(30)] + [(i, f"n{i + 1:03d}") for i in range(30)] + [(99, "zz"), (99, "zy")]
    got = connected_components(spark, spark.createDataFrame(rows, "row_id long, video_id string")).collect()
    comps = {r["video_id"]: (r["component"], r["component_size"]) for r in got}
    assert comps["n030"] == ("n000", 31) and comps["zz"] == ("zy", 2)


def test_component_search_links_rows_and_not_ids(spark, monkeypatch):
    """A component of many ids in a few rows gives the search a few links only."""
    searched, search = [], components.link_components
    monkeypatch.setattr(components, "link_components", lambda links, *ends: searched.append(links.count()) or search(links, *ends))
    rows = [(r, f"n{i:04d}") for r in range(3) for i in range(r * 200, r * 200 + 201)] + [(7, "alone"), (None, "loose"), (None, "lost"), (7, None)]
    got = connected_components(spark, spark.createDataFrame(rows + rows[:5], "row_id long, video_id string")).collect()
    comps = {r["video_id"]: (r["component"], r["component_size"]) for r in got}
    assert len(got) == len(comps) == 604 and comps["n0600"] == comps["n0000"] == ("n0000", 601)
    assert [comps[v] for v in ("alone", "loose", "lost")] == [("alone", 1), ("loose", 1), ("lost", 1)]
    assert searched[0] < 10


def test_approx_distinct_within_bounds(spark, small):
    est = {r["vertical"]: r["est_ids"] for r in approx.approx_distinct_ids_by_vertical(spark, small).collect()}
    exact = {r["vertical"]: r["n"] for r in responses.read_id_lists(spark, small).groupBy("vertical").agg(F.count_distinct("video_id").alias("n")).collect()}
    for v, n in exact.items():
        assert abs(est[v] - n) <= (1 if n < 100 else 0.05 * n), v


def test_approx_duplicate_audit_within_two_percent(spark, small):
    e = approx.approx_duplicate_audit(spark, small).collect()[0]
    x = raw_lines.duplicate_audit(spark, small).collect()[0]
    assert abs(e["est_lines"] - x["distinct_lines"]) <= 0.02 * x["distinct_lines"]
    assert abs(e["est_ids"] - x["distinct_ids"]) <= 0.02 * x["distinct_ids"]


def test_heavy_hitters_against_exact_counts(spark, small):
    rec = audit.seven_field_records(tables.video_lines(spark, small))
    n = rec.count()
    exact = {r["video_id"]: r["c"] for r in rec.groupBy("video_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["video_id"]: r["est_lines"] for r in approx.approx_heavy_hitter_ids(spark, small).collect()}
    for i, c in exact.items():
        if c >= 0.01 * n:
            assert i in got
    for i, e in got.items():
        assert exact[i] >= 0.005 * n and abs(e - exact[i]) <= 0.001 * n


def test_heavy_hitters_among_more_keys_than_are_tracked(spark):
    rows = [("hot",)] * 3000 + [("warm",)] * 600 + [(f"k{i}",) for i in range(40000)]
    got = {r["video_id"]: r["est_lines"] for r in ap.heavy_hitters(spark.createDataFrame(rows, "video_id string")).collect()}
    assert got.keys() == {"hot", "warm"} and abs(got["hot"] - 3000) <= 20 and abs(got["warm"] - 600) <= 20


def test_distinct_counts_of_small_groups_are_off_by_one_at_most(spark):
    rows = spark.range(300 * 99).selectExpr("id % 300 AS g", "concat('id', id) AS v")
    assert ap.approx_distinct(rows, "g", "v", "n").filter("abs(n - 99) > 1").count() == 0


def test_bodies_with_text_after_the_json_are_invalid(spark):
    good = '{"items":[{"id":"a"}]}'
    rows = spark.createDataFrame([(good,), (good + " xx",), (good + good,), ("[]",), (None,)], "body string")
    found = rows.select(payloads.has_items_key("body").alias("ok"), payloads.video_items("body").alias("items")).collect()
    assert [r.ok for r in found] == [True, False, False, False, False]
    assert [r["items"] is not None for r in found] == [True, False, False, False, False]


def test_quantiles_within_rank_bounds(spark, small):
    videos = reports.clean_videos(spark, small)
    per = defaultdict(list)
    for r in videos.select("category", "views").collect():
        per[r["category"]].append(r["views"])
    for r in approx.approx_view_quantiles_by_category(spark, small).collect():
        vs = sorted(per[r["category"]])
        n = len(vs)
        assert r["n_videos"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            positions = [i + 1 for i, v in enumerate(vs) if v == r[name]]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_sample_is_reproducible_and_within_bounds(spark, small):
    a = approx.sample_videos_by_category(spark, small)
    b = approx.sample_videos_by_category(spark, small)
    assert sorted(a.collect()) == sorted(b.collect())
    videos = reports.clean_videos(spark, small)
    assert a.exceptAll(videos).count() == 0
    sizes = {r["category"]: r["count"] for r in videos.groupBy("category").count().collect()}
    got = Counter(r["category"] for r in a.collect())
    for c, n in sizes.items():
        assert abs(got.get(c, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1, c


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("metric", ["views", "likes", "dislikes", "comments"])
def test_narrow_counter_equals_clean_table_column(spark, folder, metric):
    from vidcat.operators.cleaning import clean_counter

    d = sf_dir(folder)
    lines = tables.video_lines(spark, d)
    narrow = clean_counter(lines, metric)
    full = clean_lines(lines).select("video_id", metric)
    assert narrow.exceptAll(full).count() == 0 and full.exceptAll(narrow).count() == 0
