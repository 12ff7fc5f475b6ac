"""Round trips of the jobs that read folders and write outputs, on rows built here."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from vidcat.operators import crawl, ingest
from vidcat.operators.cleaning import VIDEO_SCHEMA
from vidcat.plans import jobs
from vidcat.sources import text, writers
from vidcat.streaming import changelog

# Made-up raw lines for the tests, in two files of two folders.
FILE_A = [
    "vid00000001\t10\t1\t0\t0\tMusic & Audio\t2014-01-01T00:00:00.000Z",
    "vid00000001\t9\t1\t0\t0\tMusic & Audio\t2014-01-01T00:00:00.000Z",
    "vid00000002\t3064810673\tnull\tnull\t3\tFilm/Animation\t2016-05-05T10:00:00+02:00\t",
    "",
    "junk \"quoted\" text",
]
FILE_B = [
    "vid00000003\t7\t7\t7\t7\tCafé\t2015-03-03T03:03:03Z",
    "vid00000004\t1\t2\t3\t4\tMusic & Audio\t",
]


@pytest.fixture()
def raw_folder(scratch):
    root = os.path.join(scratch, "raw")
    os.makedirs(os.path.join(root, "merged", "000"))
    os.makedirs(os.path.join(root, "merged", "001"))
    with open(os.path.join(root, "merged", "000", "videos-000.txt"), "w") as f:
        f.write("\n".join(FILE_A))  # no final newline
    with open(os.path.join(root, "merged", "001", "videos-001.txt"), "w") as f:
        f.write("\n".join(FILE_B) + "\n")
    return root


def test_clean_reads_subfolders_and_refuses_overlap(spark, raw_folder, scratch):
    out = os.path.join(scratch, "clean")
    assert jobs.clean(spark, raw_folder, out) == 3
    ids = {r["video_id"] for r in spark.read.parquet(out).collect()}
    assert ids == {"vid00000001", "vid00000002", "vid00000003"}
    with pytest.raises(ValueError):
        jobs.clean(spark, raw_folder, os.path.join(raw_folder, "inside"))
    with pytest.raises(ValueError):
        jobs.clean(spark, raw_folder, raw_folder)


def test_export_then_clean_round_trip(spark, raw_folder, scratch):
    table = os.path.join(scratch, "clean")
    jobs.clean(spark, raw_folder, table)
    tsv = os.path.join(scratch, "tsv")
    jobs.export_tsv(spark, table, tsv)
    again = os.path.join(scratch, "clean2")
    jobs.clean(spark, tsv, again)
    a, b = spark.read.parquet(table), spark.read.parquet(again)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    lines = sorted(r["value"] for r in spark.read.text(tsv).collect())
    assert "vid00000002\t3064810673\t0\t0\t3\tFilm/Animation\t2016-05-05T10:00:00.000Z" in lines


def test_compact_writes_exact_files_and_keeps_every_line(spark, raw_folder, scratch):
    out = os.path.join(scratch, "compact")
    jobs.compact(spark, raw_folder, out, num_files=2)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 2
    got = sorted(r["value"] for r in spark.read.option("lineSep", "\n").text(out).collect())
    assert got == sorted(FILE_A + FILE_B)


def test_reports_text(spark, raw_folder, scratch):
    table = os.path.join(scratch, "clean")
    jobs.clean(spark, raw_folder, table)
    root = os.path.join(scratch, "reports")
    os.makedirs(os.path.join(root, "other"))
    written = jobs.reports(spark, table, root)
    assert len(written) == 9 and written["top_viewed_videos"] == (3, 3) and written["top_videos_per_year"] == (3, 3)
    assert os.path.exists(os.path.join(root, "other"))
    per_year = [r["value"] for r in spark.read.text(os.path.join(root, "top_categories_per_year")).collect()]
    assert per_year == ["(2014,1,Music & Audio,10.0)", "(2015,1,Café,7.0)", "(2016,1,Film/Animation,3.064810673E9)"]
    viewed = [r["value"] for r in spark.read.text(os.path.join(root, "top_viewed_videos")).collect()]
    assert viewed == ["(3064810673,vid00000002)", "(10,vid00000001)", "(7,vid00000003)"]
    liked = [r["value"] for r in spark.read.text(os.path.join(root, "top_liked_videos")).collect()]
    assert liked[0] == "(7.0,vid00000003)"
    means = {r["value"] for r in spark.read.text(os.path.join(root, "top_categories_by_avg_views")).collect()}
    assert "(3.064810673E9,Film/Animation)" in means
    assert len(glob.glob(os.path.join(root, "top_viewed_videos", "part-*"))) == 1


def test_audit_keeps_other_results(spark, raw_folder, scratch):
    audit_dir = os.path.join(scratch, "output")
    os.makedirs(os.path.join(audit_dir, "other"))
    open(os.path.join(audit_dir, "other", "keep.txt"), "w").close()
    lines, ids = jobs.duplicate_audit(spark, raw_folder, audit_dir)
    assert (lines, ids) == (4, 3)
    assert os.path.exists(os.path.join(audit_dir, "other", "keep.txt"))
    assert spark.read.text(os.path.join(audit_dir, "preview")).count() == len(FILE_A) + len(FILE_B)


def test_views_by_id_sorted(spark, raw_folder, scratch):
    out = os.path.join(scratch, "views")
    jobs.views_by_video_id(spark, raw_folder, out)
    got = [r["value"] for r in spark.read.text(out).collect()]
    assert got == ["vid00000001\t9", "vid00000001\t10", "vid00000002\t3064810673", "vid00000003\t7", "vid00000004\t1"]


def test_id_lists_round_trip_keeps_odd_names(spark, scratch):
    ids = spark.createDataFrame([("Arts & Crafts", "a1"), ("Cars/Motors", "b1"), ("Café", "c1")], "vertical string, value string")
    out = os.path.join(scratch, "lists")
    writers.write_partitioned_lines(ids, out, "vertical", "value")
    back = spark.read.text(out).select("vertical", "value")
    assert sorted(back.collect()) == sorted(ids.collect())


def test_validate_fails_on_duplicates(spark, scratch):
    table = os.path.join(scratch, "t")
    spark.createDataFrame(
        [("a", 1, 0, 0, 0, "x", None), ("a", 2, 0, 0, 0, "x", None)],
        "video_id string, views long, likes long, dislikes long, comments long, category string, published_at timestamp_ntz",
    ).write.parquet(table)
    with pytest.raises(jobs.ValidationError):
        jobs.validate(spark, table)
    counts = {r["rule"]: r["n_violations"] for r in spark.read.parquet(table + "_validation").collect()}
    assert counts["duplicate_id"] == 2 and counts["id_not_11_chars"] == 2 and counts["null_published_at"] == 2


def test_write_refuses_parent_of_input(scratch):
    with pytest.raises(ValueError):
        writers.check_output(scratch, os.path.join(scratch, "input"))
    writers.check_output(os.path.join(scratch, "a"), os.path.join(scratch, "ab"))


def test_overlap_is_seen_through_ports_and_default_file_systems(spark):
    for output, source in (("hdfs://nn/data", "hdfs://nn:8020/data/raw"), ("file:/data/x", "/data/x"), ("/data/x/y", "file:///data/x")):
        with pytest.raises(ValueError):
            writers.check_output(output, source)
    writers.check_output("hdfs://nn/data", "hdfs://other/data")


def test_preview_and_quarantine_follow_file_order(spark, scratch):
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    for name, n in (("a.txt", 30), ("b.txt", 5000)):
        with open(os.path.join(raw, name), "w") as f:
            f.writelines(f"{name} {i}\n" for i in range(1, n + 1))
    jobs.preview(spark, raw, os.path.join(scratch, "preview"), 40)
    got = [r.value for r in spark.read.text(os.path.join(scratch, "preview")).collect()]
    assert got == [f"a.txt {i}" for i in range(1, 31)] + [f"b.txt {i}" for i in range(1, 11)]
    jobs.quarantine(spark, raw, os.path.join(scratch, "good"), os.path.join(scratch, "bad"))
    rows = spark.read.parquet(os.path.join(scratch, "bad")).collect()
    assert len(rows) == 5030 and all(r.value.endswith(f" {r.line_no}") for r in rows)
    with pytest.raises(ValueError):
        jobs.quarantine(spark, raw, os.path.join(scratch, "one"), os.path.join(scratch, "one", "inside"))


def test_written_id_lists_read_back_under_their_vertical(spark, scratch):
    names = ["Arts & Café", "A+B", "Cars/Motors", "100%"]
    ids = spark.createDataFrame([(n, f"id{i}") for i, n in enumerate(names)], "vertical string, value string")
    writers.write_partitioned_lines(ids, os.path.join(scratch, "lists"), "vertical", "value")
    lines = text.read_id_list_files(spark, os.path.join(scratch, "lists")).withColumn("line_no", F.lit(1))
    assert {(r.vertical, r.video_id) for r in ingest.read_id_lists(lines).collect()} == {(n, f"id{i}") for i, n in enumerate(names)}
    with open(os.path.join(scratch, "Arts & A+B Café.txt"), "w") as f:
        f.write("x1\n")
    plain = text.read_id_list_files(spark, os.path.join(scratch, "Arts & A+B Café.txt")).withColumn("line_no", F.lit(1))
    assert ingest.read_id_lists(plain).first().vertical == "Arts & A+B Café"


def test_change_log_is_found_through_a_file_uri(spark, scratch):
    changelog.batch_writer(f"file:{scratch}/t")(spark.createDataFrame([("a", 1)], "k string, v int"), 0)
    assert changelog.read_changes(spark, f"file:{scratch}/t", "k string, v int").count() == 1
    assert changelog.read_changes(spark, f"file:{scratch}/none", "k string, v int").count() == 0


def test_only_manifests_of_string_lists_are_expanded(spark):
    # Made-up manifest bodies; only the first is well formed.
    bodies = ['{"_A": ["x/y"], "_B": []}', '{"_A": [1, 2]}', '{"_A": ["x", 3]}', '{"_A": ["x"]} more', '{"_A": "x"}', "[1]", "", None]
    rows = spark.createDataFrame([("u", b) for b in bodies], "source_url string, body string")
    assert [(r.vertical, r.block_url) for r in crawl.expand_manifest(rows).collect()] == [("A", crawl.BLOCK_URL_PREFIX + "y.js")]


def test_upsert_rewrites_only_the_buckets_it_touches(spark, scratch):
    def rows(*items):
        made = [(f"vid{i:08d}", views, None, 0, 0, "Music", None, dt.datetime(2017, 12, day)) for i, views, day in items]
        return spark.createDataFrame(made, VIDEO_SCHEMA + ", fetched_at timestamp")

    table = os.path.join(scratch, "videos")
    jobs.upsert(spark, table, rows(*[(i, i, 1) for i in range(500)]))
    files = set(glob.glob(os.path.join(table, "version=*", "bucket=*", "part-*")))
    for _ in range(2):  # the second run changes nothing
        assert jobs.upsert(spark, table, rows((7, 1000, 3), (7, 2000, 2), (900, 5, 2))) == 2
        found = {r.video_id: r.views for r in jobs.current_videos(spark, table).read().collect()}
        assert found == {f"vid{i:08d}": i for i in range(500)} | {"vid00000007": 1000, "vid00000900": 5}
    assert len(set(glob.glob(os.path.join(table, "version=1", "bucket=*")))) == 2
    assert files <= set(glob.glob(os.path.join(table, "version=*", "bucket=*", "part-*")))
    assert len(jobs.current_videos(spark, table).replaced_folders()) == 4


def test_five_small_files_become_five(spark, scratch):
    raw, out = os.path.join(scratch, "raw"), os.path.join(scratch, "out")
    os.makedirs(raw)
    for i in range(5):
        with open(os.path.join(raw, f"{i}.txt"), "w") as f:
            f.write(f"{2 * i}\n{2 * i + 1}\n")
    jobs.compact(spark, raw, out, 5)
    files = sorted(glob.glob(os.path.join(out, "part-*")))
    assert sorted(open(f).read().split() for f in files) == [[str(2 * i), str(2 * i + 1)] for i in range(5)]
    with pytest.raises(ValueError, match="too few"):
        jobs.compact(spark, raw, out, 11)
    assert sorted(glob.glob(os.path.join(out, "part-*"))) == files


def test_named_id_lists_are_published_together(spark, scratch):
    names = ["Arts & Café", "A+B", "Cars/Motors", "100%", "Dr. Who", "a%2Fb"]
    ids = [(n, f"id{i}-{k}") for i, n in enumerate(names) for k in range(3)]
    out = os.path.join(scratch, "lists")
    table = spark.createDataFrame(ids[::-1], "vertical string, video_id string").repartition(4)
    assert writers.write_named_files(table.filter("vertical = 'A+B'"), out, "vertical", "video_id") is None
    replaced = writers.write_named_files(table, out, "vertical", "video_id")
    assert [f for f in os.listdir(replaced) if f[0] != "."] == ["A+B.txt"] and len([f for f in os.listdir(out) if not f.startswith(".")]) == len(names)
    with open(os.path.join(out, "Arts & Café.txt")) as f:
        assert f.read() == "id0-0\nid0-1\nid0-2\n"
    lines = text.read_id_list_files(spark, out).withColumn("line_no", F.lit(1))
    assert sorted((r.vertical, r.video_id) for r in ingest.read_id_lists(lines).collect()) == sorted(ids)
    assert sorted(f for f in os.listdir(scratch) if f.startswith("_")) == [os.path.basename(replaced)]


def test_planned_requests_ask_for_no_id_twice(spark, scratch):
    def stored(name, rows, schema):
        path = os.path.join(scratch, name)
        spark.createDataFrame(rows, schema).write.parquet(path)
        return path

    manifests = stored("m", [("u", None, '{"_News": ["/m/aaaa"], "_Arts & Café": ["/m/bbbb"]}')], "source_url string, fetched_at timestamp, body string")
    when = dt.datetime(2017, 12, 1)
    blocks = stored("b", [(crawl.BLOCK_URL_PREFIX + f"{t}.js", "x", when, f'p("{t}","{ids}");') for t, ids in (("aaaa", "id01;id02;id03;"), ("bbbb", "id02;id04;id04;"))],
                    "block_url string, vertical string, fetched_at timestamp, body string")
    answers = stored("r", [(1, when, '{"items": [{"id": "id03"}]}'), (2, when, None)], "file_no long, fetched_at timestamp, body string")
    out = os.path.join(scratch, "planned")
    assert jobs.plan_requests(spark, manifests, blocks, answers, out) == {"verticals": 2, "ids": 3}
    assert {f: open(os.path.join(out, f)).read().split() for f in os.listdir(out) if f.endswith("txt")} == {"News.txt": ["id01"], "Arts & Café.txt": ["id02", "id04"]}
