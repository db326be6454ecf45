"""Command line: ``python -m skillgrid <job> [options]``.

Jobs:
  matches          write the qualified (day, member, link) rows as Parquet
  assignment-job   append a run's matches to the assignment table
  rerun            replace one batch of the assignment table
  restart          redo the latest unfinished assignment run from the batch log
  merge            close open rows no longer matched, insert new matches
  word-count       count the words of text files, write "word: count" lines
  ingest           load the source tables, quarantine rows missing a needed field

The assignment table and the batch log are tables of the session's catalog; other
output goes under the paths given here.  Lineage cuts go to the folder named by ``spark.checkpoint.dir`` (pass ``--checkpoint-dir`` only
where the cluster names none).
"""

from __future__ import annotations

import argparse
import datetime as dt

from skillgrid.functions import temporal
from skillgrid.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m skillgrid", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=["matches", "assignment-job", "rerun", "restart", "merge",
                                   "word-count", "ingest"])
    p.add_argument("--tables", help="folder holding <table>.parquet sources")
    p.add_argument("--target", help="assignment table, by its name in the catalog")
    p.add_argument("--log", help="batch log table, by its name in the catalog (restart)")
    p.add_argument("--out", help="output folder")
    p.add_argument("--glob", help="text files to count (word-count)")
    p.add_argument("--as-of", help="the run's now, in UTC; the clock, read once, by default")
    p.add_argument("--days", type=int, default=temporal.DEFAULT_DAYS)
    p.add_argument("--batch-id", type=int, default=0)
    p.add_argument("--user", default="assign_batch")
    p.add_argument("--scope", choices=["global", "stream"], default="global")
    p.add_argument("--master")
    p.add_argument("--checkpoint-dir")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    args.as_of = args.as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark = build_session("skillgrid", master=args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    from skillgrid.plans import assignment, assignment_job, ingest, wordcount_job
    if args.job == "matches":
        (assignment.run_skill_group_matches(spark, args.tables, args.as_of, args.days, args.scope)
         .write.mode("errorifexists").parquet(args.out))
    elif args.job == "assignment-job":
        assignment_job.assignment_job(spark, args.tables, args.target, args.as_of, args.days,
                                      args.batch_id, args.user, args.scope)
    elif args.job == "rerun":
        assignment_job.rerun_assignment_batch(spark, args.tables, args.target, args.as_of,
                                              args.days, args.batch_id, args.user, args.scope)
    elif args.job == "restart":
        assignment_job.restart_interrupted_run(spark, args.tables, args.target, args.log,
                                               args.days, args.user)
    elif args.job == "merge":
        assignment_job.merge_assignments(spark, args.tables, args.target, args.as_of, args.days,
                                         args.batch_id, args.user)
    elif args.job == "word-count":
        wordcount_job.word_count_job(spark, args.glob, args.out)
    elif args.job == "ingest":
        ingest.ingest_sources(spark, args.tables, args.out)
    spark.stop()


if __name__ == "__main__":
    main()
