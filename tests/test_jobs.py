"""Batch jobs with quarantine and published outputs, on the smallest sample tables."""

from __future__ import annotations

from keyflow.plans import balances as B
from keyflow.plans import enrichment as EN
from keyflow.plans import preferences as P
from keyflow.plans import words as W
from keyflow.sources.logs import log_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_word_count_jobs(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    src = f"{folder}/text_lines.parquet"
    W.run_word_count(spark, "words", src, str(tmp_path / "ascii"), str(tmp_path / "ck"))
    assert _rows(spark.read.parquet(str(tmp_path / "ascii" / "table"))) == _rows(W.word_count_from(spark, folder))
    W.run_word_count(spark, "words", src, str(tmp_path / "uni"), str(tmp_path / "ck"), alphabet="unicode")
    from keyflow.functions.codecs import bytes_long, utf8_text
    from keyflow.sources.logs import read_written_log

    published = read_written_log(spark, str(tmp_path / "uni" / "published"), binary=True)

    decoded = published.select(utf8_text("key").alias("word"), bytes_long("value").alias("count"))
    assert _rows(decoded) == _rows(W.word_count_unicode_from(spark, folder))


def test_balance_job(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    from keyflow.sources.logs import read_written_log

    B.run_account_balances(spark, "bal", f"{folder}/bank_transactions.parquet", str(tmp_path / "out"), str(tmp_path / "ck"))
    published = read_written_log(spark, str(tmp_path / "out" / "balances"))
    assert _rows(published.select("key", "value")) == _rows(B.account_balances_from(spark, folder))
    assert {r.partition for r in published.collect()} <= {0, 1, 2, 3}
    assert _rows(spark.read.parquet(str(tmp_path / "out" / "quarantine"))) == _rows(B.transaction_quarantine_from(spark, folder))


def test_preference_job_goes_through_a_compacted_log(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    P.run_preference_counts(spark, "colours", f"{folder}/colour_votes.parquet", str(tmp_path / "out"), str(tmp_path / "ck"))
    assert _rows(spark.read.parquet(str(tmp_path / "out" / "table"))) == _rows(P.preference_counts_from(spark, folder))
    intermediate = spark.read.parquet(str(tmp_path / "ck" / "colours" / "votes-by-user"))
    assert intermediate.count() == P.current_colour_by_user_from(spark, folder).count()


def test_enrichment_job_writes_both_outputs(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    EN.run_purchase_enrichment(
        spark, "enrich", f"{folder}/user_purchases.parquet", f"{folder}/user_changes.parquet",
        str(tmp_path / "out"), str(tmp_path / "ck"),
    )
    out = spark.read.parquet(str(tmp_path / "out"))
    left = out.where("output = 'left'").select("partition", "offset", "key", "value")
    inner = out.where("output = 'inner'").select("partition", "offset", "key", "value")
    assert _rows(left) == _rows(EN.purchase_enrichment_left_from(spark, folder))
    assert _rows(inner) == _rows(EN.purchase_enrichment_inner_from(spark, folder))
    assert set(_rows(inner)) <= set(_rows(left))
    assert log_table(spark, folder, "user_purchases").count() >= len(_rows(left))


def test_log_jobs_write_new_logs(spark, data_dir, tmp_path):
    from keyflow.plans import logs as L
    from keyflow.sources.logs import read_written_log

    folder = f"{data_dir}/sf0.001"
    L.run_log_compact(spark, "compact", f"{folder}/user_changes.parquet", str(tmp_path / "compact"))
    assert _rows(read_written_log(spark, str(tmp_path / "compact"))) == _rows(EN.log_compact_from(spark, folder).select(
        "key", "value", "partition", "offset", "timestamp"))
    L.run_log_publish(spark, "publish", f"{folder}/user_changes.parquet", str(tmp_path / "publish"))
    published = read_written_log(spark, str(tmp_path / "publish"))
    assert published.count() == L.log_publish_from(spark, folder).count()
    L.run_count_log_to_text(spark, "text", f"{folder}/count_changelog.parquet", str(tmp_path / "text"))
    assert _rows(read_written_log(spark, str(tmp_path / "text" / "log"))) == _rows(L.count_log_to_text_from(spark, folder))
    L.run_count_changelog_current(spark, "current", f"{folder}/count_changelog.parquet", str(tmp_path / "current"))
    assert _rows(spark.read.parquet(str(tmp_path / "current" / "table"))) == _rows(L.count_changelog_current_from(spark, folder))
    bad = spark.read.parquet(str(tmp_path / "current" / "quarantine")).collect()
    assert all(r.value is not None and len(r.value) != 8 for r in bad)


def test_decode_jobs_write_typed_tables(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    B.run_decode_transactions(spark, "tx", f"{folder}/bank_transactions.parquet", str(tmp_path / "tx"))
    assert spark.read.parquet(str(tmp_path / "tx")).count() == B.decode_transactions_from(spark, folder).count()
    P.run_decode_votes(spark, "votes", f"{folder}/colour_votes.parquet", str(tmp_path / "votes"))
    assert spark.read.parquet(str(tmp_path / "votes")).count() == P.decode_votes_from(spark, folder).count()


def test_command_line_runs_a_batch_and_a_streaming_job(spark, data_dir, tmp_path):
    from keyflow.__main__ import _parser, run
    from keyflow.streaming.sinks import latest_updates

    folder = f"{data_dir}/sf0.001"
    args = _parser().parse_args([
        "balances", "--app", "cli", "--input", f"{folder}/bank_transactions.parquet",
        "--output", str(tmp_path / "bal"), "--checkpoint", str(tmp_path / "ck"),
    ])
    run(args, spark)
    from keyflow.sources.logs import read_written_log

    assert _rows(read_written_log(spark, str(tmp_path / "bal" / "balances")).select("key", "value")) == _rows(
        B.account_balances_from(spark, folder))
    args = _parser().parse_args([
        "preferences-stream", "--app", "cli", "--input", f"{folder}/colour_votes.parquet",
        "--output", str(tmp_path / "pref"), "--checkpoint", str(tmp_path / "ck"), "--once",
    ])
    run(args, spark)
    assert _rows(latest_updates(spark, str(tmp_path / "pref" / "cli" / "updates"), ["colour"])) == _rows(
        P.preference_counts_from(spark, folder))
