"""The command line writes the same rows as the job it runs."""

from __future__ import annotations

from tweetlens.__main__ import main
from tweetlens.plans import rankings as R


def test_report_command_writes_the_job(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    assert main(["report", "top_hashtags", sf001, out]) == 0
    got = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert got == sorted(map(tuple, R.top_hashtags(spark, sf001).collect()))


def test_ingest_command_counts_add_up(spark, tiny, tmp_path, capsys):
    import json

    assert main(["ingest", tiny, str(tmp_path / "ingest")]) == 0
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    t = counts["tweets"]
    assert t["read"] == t["parsed"] + t["quarantined"] and t["parsed"] > 0


def test_stored_tables_are_repaired_and_erased_once(sf001, tmp_path, capsys):
    import json

    stored = str(tmp_path / "stored")
    said = lambda *args: main(list(args)) or json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert main(["store", sf001, stored]) == 0
    assert said("repair", stored)["repaired"] > 0 == said("repair", stored)["repaired"]
    assert said("erase", sf001, stored)["users"] > 0
