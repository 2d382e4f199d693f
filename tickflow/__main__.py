"""Run one job over a warehouse folder and write its result.

    python -m tickflow <job> <warehouse folder> <output folder> [--format parquet|json]

``<job>`` is a function of :mod:`tickflow.plans.jobs` taking ``(spark, root)``,
e.g. ``refresh_daily_mart``, ``dq_suite``, ``dq_gate_history`` or
``daily_summary_from_ticks``; ``python -m tickflow --list`` names them all.

    python -m tickflow gate <warehouse folder> <report folder> [--as-of TIME]

stores the quality gate's report and exits with 1 if it has errors.

    python -m tickflow consume <topic> <store> [--brokers HOST:PORT] [--once]
    python -m tickflow produce <warehouse folder> <topic> --checkpoint FOLDER [--brokers HOST:PORT] [--once]

run the tick consumer and the quote producer until they are stopped. Without brokers
the topic is a folder of files; ``--once`` ends when all that is there has been handled.

    python -m tickflow restore <archive folder> <fact table>

rebuilds a lost fact table from the consumer's archive.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime, timezone

from tickflow.plans import jobs
from tickflow.plans.warehouse import Warehouse
from tickflow.session import build_session
from tickflow.sources.tables import restore_metrics
from tickflow.streaming.service import start_consumer, start_producer


def available_jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        if len(params) >= 2 and params[0].name == "spark" and params[1].name == "root" \
                and all(p.default is not inspect.Parameter.empty for p in params[2:]):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--as-of", type=datetime.fromisoformat, help="evaluation time of the gate, in UTC (default: now)")
    parser.add_argument("--brokers", help="Kafka servers of the topic")
    parser.add_argument("--checkpoint", help="where the producer keeps its progress")
    parser.add_argument("--once", action="store_true", help="stop when all that is there has been handled")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.job == "gate" and args.root and args.output:
        as_of = args.as_of or datetime.now(timezone.utc).replace(tzinfo=None)
        try:
            jobs.run_quality_gate(build_session(app_name="tickflow-gate"), args.root, args.output, as_of)
        except jobs.QualityGateFailed as failed:
            print(failed, file=sys.stderr)
            return 1
        return 0
    if args.job == "restore" and args.root and args.output:
        restore_metrics(build_session(app_name="tickflow-restore"), args.root, args.output)
        return 0
    if args.job == "consume" and args.root and args.output:
        start_consumer(build_session(app_name="tickflow-consume"), args.root, args.output, args.brokers, args.once).awaitTermination()
        return 0
    if args.job == "produce" and args.root and args.output and args.checkpoint:
        w = Warehouse(build_session(app_name="tickflow-produce"), args.root)
        start_producer(w.spark, w.path("quote_polls"), w.universe(), args.output, args.checkpoint, args.brokers, args.once).awaitTermination()
        return 0
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.root or not args.output:
        parser.error("give a listed job, a warehouse folder and an output folder")
    spark = build_session(app_name=f"tickflow-{args.job}")
    result = registry[args.job](spark, args.root)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
