"""Run keyflow jobs from the command line.

    python -m keyflow <job> --app NAME --input PATH --output PATH --checkpoint PATH [options]
    spark-submit keyflow/__main__.py <job> ...

Batch jobs read a log from its earliest record and write their outputs and
quarantine under ``--output``. Streaming jobs (``*-stream``) keep their state
under ``--checkpoint``/``--app``: rerunning with the same name resumes, a new name
replays from the start. ``--once`` processes what is available and stops;
otherwise the query runs until stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

BATCH = {
    "word-count": "ASCII word count (counts as decimal text)",
    "word-count-unicode": "Unicode word count, published as 8-byte counts",
    "preferences": "users per allowed colour, through a compacted votes-by-user log",
    "balances": "account balances published as a compacted JSON log",
    "enrichment": "purchases enriched with the final user table (left and inner)",
    "compact": "compact a changelog to the last record per key",
    "publish": "republish a changelog with new partitions and dense offsets",
    "count-log-to-text": "re-encode the binary count log as text records",
}
STREAMS = {
    "word-count-stream": "streaming ASCII word count",
    "balances-stream": "exactly-once streaming balances",
    "balance-updates-stream": "every intermediate balance, one per counted transaction",
    "word-updates-stream": "every intermediate Unicode word count, one per token",
    "preferences-stream": "streaming colour counts with retractions",
    "applications-stream": "all pipelines over the topics of a Kafka broker, results written back to it",
    "users-stream": "current user table maintained from the changelog stream",
    "enrichment-replay": "purchases streamed against the user table loaded at start",
    "enrichment-stream": "purchases enriched against the live user table",
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="keyflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=sorted({**BATCH, **STREAMS}), help="; ".join(f"{k}: {v}" for k, v in {**BATCH, **STREAMS}.items()))
    p.add_argument("--app", required=True, help="application name")
    p.add_argument("--input", required=True, help="log to read (purchases for the enrichment jobs; host:port of a broker for applications-stream)")
    p.add_argument("--users", help="user changelog, for the enrichment jobs")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--partitions", type=int, default=None, help="partitions of a published log")
    p.add_argument("--on-error", choices=["quarantine", "fail"], default="quarantine")
    p.add_argument("--once", action="store_true", help="streaming: process what is available, then stop")
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    from keyflow.plans import balances, enrichment, logs, preferences, words
    from keyflow.plans.applications import INPUT_TOPICS
    from keyflow.sources.logs import kafka_writer, read_kafka_feed
    from keyflow.streaming import applications, queries

    a = args
    if a.job == "word-count":
        words.run_word_count(spark, a.app, a.input, a.output, a.checkpoint, on_error=a.on_error)
    elif a.job == "word-count-unicode":
        words.run_word_count(spark, a.app, a.input, a.output, a.checkpoint, alphabet="unicode",
                             partitions=a.partitions or 2, on_error=a.on_error)
    elif a.job == "preferences":
        preferences.run_preference_counts(spark, a.app, a.input, a.output, a.checkpoint,
                                          partitions=a.partitions or 3, on_error=a.on_error)
    elif a.job == "balances":
        balances.run_account_balances(spark, a.app, a.input, a.output, a.checkpoint,
                                      partitions=a.partitions or 4, on_error=a.on_error)
    elif a.job == "enrichment":
        enrichment.run_purchase_enrichment(spark, a.app, a.input, a.users, a.output, a.checkpoint)
    elif a.job == "compact":
        logs.run_log_compact(spark, a.app, a.input, a.output)
    elif a.job == "publish":
        logs.run_log_publish(spark, a.app, a.input, a.output, a.partitions or 4)
    elif a.job == "count-log-to-text":
        logs.run_count_log_to_text(spark, a.app, a.input, a.output)
    else:
        starters = {
            "applications-stream": lambda: applications.start_applications(
                read_kafka_feed(spark, a.input, INPUT_TOPICS), a.app, a.output, a.checkpoint, kafka_writer(a.input), available_now=a.once),
            "word-count-stream": lambda: queries.start_word_count_stream(
                spark, a.app, a.input, a.output, a.checkpoint, available_now=a.once),
            "balances-stream": lambda: queries.start_balance_stream(
                spark, a.app, a.input, a.output, a.checkpoint, available_now=a.once),
            "balance-updates-stream": lambda: queries.start_balance_updates_stream(
                spark, a.app, a.input, a.output, a.checkpoint, available_now=a.once),
            "word-updates-stream": lambda: queries.start_word_updates_stream(
                spark, a.app, a.input, a.output, a.checkpoint, available_now=a.once),
            "preferences-stream": lambda: queries.start_preference_stream(
                spark, a.app, a.input, a.output, a.checkpoint, available_now=a.once),
            "users-stream": lambda: queries.start_user_table_stream(
                spark, a.app, a.input, a.output, a.checkpoint, available_now=a.once),
            "enrichment-replay": lambda: queries.start_enrichment_replay(
                spark, a.app, a.input, a.users, a.output, a.checkpoint, available_now=a.once),
            "enrichment-stream": lambda: queries.start_enrichment_stream(
                spark, a.app, a.input, a.users, a.output, a.checkpoint, available_now=a.once),
        }
        started = starters[a.job]()
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.job.startswith("enrichment") and not args.users:
        raise SystemExit("--users is required for the enrichment jobs")
    spark = SparkSession.builder.appName(f"keyflow-{args.app}").getOrCreate()
    run(args, spark)


if __name__ == "__main__":
    main()
