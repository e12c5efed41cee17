"""Command-line runner: ``python -m vigil.run JOB DATA_DIR OUT_DIR``.

Runs one named job over the tables in DATA_DIR and stores its result under
OUT_DIR, using the job's table layout when it has one (``sources.sinks``)
and a plain Parquet table named after the job otherwise.  ``--list`` prints
the job names.
"""

from __future__ import annotations

import argparse
import inspect

from vigil.plans import capture, evaluation, federated, frames, labelling, messages, publishing, tuning
from vigil.session import build_session
from vigil.sources.sinks import SINKS, Sink, write
from vigil.streaming import alarms, ingest, rounds, scores
from vigil.streaming import labelling as labelling_streams
from vigil.streaming import messages as message_streams


def jobs() -> dict:
    """Every public job function of the plan and streaming modules, by name."""
    found = {}
    for module in (labelling, frames, capture, messages, federated, evaluation, tuning, publishing, ingest,
                   message_streams, alarms, labelling_streams, rounds, scores):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints (sets spark.checkpoint.dir when the cluster has none)")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(app=f"vigil-{args.job}", master=args.master, conf=conf)
    df = table[args.job](spark, args.data_dir)
    path = write(df, SINKS.get(args.job, Sink(args.job)), args.out_dir)
    print(path)


if __name__ == "__main__":
    main()
