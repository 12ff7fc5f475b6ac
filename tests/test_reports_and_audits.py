"""Publishing, refreshing and the audits of hot keys, on rows made up for the tests."""

import datetime as dt
import os
from collections import Counter

from vidcat.operators import audit, cleaning, crawl
from vidcat.operators.joins import join_per_key
from vidcat.plans import publish
from vidcat.sources.tables import read_table
from tests.conftest import sf_dir


def test_refreshed_reports_differ_by_the_listed_lines(spark, scratch):
    data = sf_dir("sf0.001")
    changes = publish.refresh_reports(spark, data, scratch).collect()
    lines = read_table(spark, data, "video_lines").select("value")
    old = publish.report_lines(publish.clean_lines(lines))
    new = publish.report_lines(publish.clean_lines(lines.unionByName(read_table(spark, data, "fetched_lines").select("value"))))
    before, after = ({tuple(r) for r in side.collect()} for side in (old, new))
    removed, added = ({(r.report, r.line) for r in changes if r.change == c} for c in ("removed", "added"))
    assert removed == before - after and added == after - before and added and len(changes) == len(removed) + len(added)
    written = {(name, r.value) for name in publish.published_reports() for r in spark.read.text(os.path.join(scratch, name)).collect()}
    assert written == after and len(os.listdir(scratch)) == 9


def test_reports_of_no_videos(spark, scratch):
    empty = publish.clean_lines(spark.createDataFrame([], "value string"))
    assert set(publish.write_reports(empty, scratch).values()) == {(0, 0)}


def test_a_hot_id_is_superseded_like_any_other(spark):
    day = dt.datetime(2017, 12, 1)
    rows = []
    for i in range(60):
        line = "\t1\t1\t1\t1\tMusic\t2014-01-01T00:00:00Z"
        rows += [(f"f{i}", day + dt.timedelta(hours=i // 2), v + line) for v in ("hot", "hot", f"own{i}", f"pair{i // 2}")]
    rows += [("junk", day, "junk"), ("f0", day, "HOT" + rows[0][2][3:] + "\t")]
    lines = spark.createDataFrame(rows, "file_name string, file_modified timestamp, value string")
    found = {r.file_name: tuple(r)[1:] for r in audit.superseded_by_file(lines).collect()}
    assert found == {"junk": (0, 0, None), "f0": (5, 2, 0.4)} | {f"f{i}": (4, 2, 0.5) for i in range(1, 58)} | {"f58": (4, 0, 0.0), "f59": (4, 0, 0.0)}


def test_hot_and_cold_keys_join_alike(spark):
    rows = spark.range(20_000).selectExpr("if(id % 2 = 0, 'hot', concat('k', id)) AS k", "id")
    per_key = rows.groupBy("k").agg({"id": "max", "*": "count"}).toDF("k", "n", "top")
    joined = join_per_key(rows, per_key, "k", "n")
    assert joined.count() == 20_000 and joined.filter("k = 'hot' AND top = 19998").count() == 10_000


def test_overlap_counts_each_id_once_per_pair(spark):
    listed = [(v, "everywhere") for v in "abcdefgh"] + [("a", "x"), ("a", "x"), ("b", "x"), ("B", "x"), ("c", "alone")]
    table = spark.createDataFrame(listed, "vertical string, video_id string")
    ids = {v: {i for w, i in listed if w == v} for v, _ in listed}
    expected = {(a, b): (len(ids[a] & ids[b]), len(ids[a] & ids[b]) / len(ids[a] | ids[b])) for a in ids for b in ids if a < b and ids[a] & ids[b]}
    rows = crawl.vertical_overlap(table).collect()
    assert {(r.vertical_a, r.vertical_b): (r.n_shared, r.jaccard) for r in rows} == expected and max(Counter(r[:2] for r in rows).values()) == 1


def test_fused_records_are_cut_apart(spark):
    a, b = ("vid0000000a\t5\tnull\t0\t1\tMusic\t2014-01-01T00:00:00.000Z", "-_d0000000b\t6\t1\t0\t1\tMusic\t2015-01-01T00:00:00Z")
    lines = {a + b: [a, b], "vid00" + b: ["vid00", b], a: [a], a[:30] + b + a: [a[:30], b, a], "junk": ["junk"], "": [""], "x\ty\t": ["x\ty\t"]}
    for line, expected in lines.items():
        once = cleaning.cut_fused_records(spark.createDataFrame([(line,)], "value string"))
        assert [r.value for r in once.collect()] == expected == [r.value for r in cleaning.cut_fused_records(once).collect()]
