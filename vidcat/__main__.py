"""Command line: `python -m vidcat <job> ...` (or through spark-submit)."""

from __future__ import annotations

import argparse
import json
import logging

from vidcat.plans import jobs
from vidcat.session import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="vidcat", description="Video catalogue jobs on Spark")
    p.add_argument("--master", default=None, help="Spark master; left to spark-submit when omitted")
    sub = p.add_subparsers(dest="job", required=True)
    for name, args in {
        "clean": ["input_dir", "output_dir"],
        "reports": ["table_dir", "output_root"],
        "views-by-id": ["input_dir", "output_dir"],
        "audit": ["input_dir", "audit_dir"],
        "preview": ["input_dir", "output_dir"],
        "quarantine": ["input_dir", "accepted_dir", "quarantine_dir"],
        "compact": ["input_dir", "output_dir", "num_files"],
        "export": ["table_dir", "output_dir"],
        "ingest": ["responses", "categories", "id_lists_dir", "output_dir"],
        "build": ["responses", "categories", "id_lines", "output_dir"],
        "validate": ["table_dir"],
        "scrape": ["manifests", "blocks", "output_dir"],
        "plan": ["manifests", "blocks", "responses", "output_dir"],
        "history": ["responses", "history_dir"],
        "refetch": ["id_lines", "responses", "output_dir"],
    }.items():
        sp = sub.add_parser(name)
        for a in args:
            sp.add_argument(a)
    ns = p.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(master=ns.master)
    j = ns.job
    if j == "clean":
        out = jobs.clean(spark, ns.input_dir, ns.output_dir)
    elif j == "reports":
        out = jobs.reports(spark, ns.table_dir, ns.output_root)
    elif j == "views-by-id":
        out = jobs.views_by_video_id(spark, ns.input_dir, ns.output_dir)
    elif j == "audit":
        out = jobs.duplicate_audit(spark, ns.input_dir, ns.audit_dir)
    elif j == "preview":
        out = jobs.preview(spark, ns.input_dir, ns.output_dir)
    elif j == "quarantine":
        out = jobs.quarantine(spark, ns.input_dir, ns.accepted_dir, ns.quarantine_dir)
    elif j == "compact":
        out = jobs.compact(spark, ns.input_dir, ns.output_dir, int(ns.num_files))
    elif j == "export":
        out = jobs.export_tsv(spark, ns.table_dir, ns.output_dir)
    elif j == "ingest":
        out = jobs.ingest_responses(spark, ns.responses, ns.categories, ns.id_lists_dir, ns.output_dir)
    elif j == "build":
        out = jobs.build_table(spark, ns.responses, ns.categories, ns.id_lines, ns.output_dir)
    elif j == "validate":
        out = jobs.validate(spark, ns.table_dir)
    elif j == "scrape":
        out = jobs.scrape(spark, ns.manifests, ns.blocks, ns.output_dir)
    elif j == "plan":
        out = jobs.plan_requests(spark, ns.manifests, ns.blocks, ns.responses, ns.output_dir)
    elif j == "history":
        out = jobs.add_to_history(spark, ns.responses, ns.history_dir)
    else:
        out = jobs.refetch(spark, ns.id_lines, ns.responses, ns.output_dir)
    print(json.dumps(out, default=str))


if __name__ == "__main__":
    main()
