"""What writing jobs leave in the folder they are given."""

import json

import pytest

from tests.ledger import ledger
from tillroll import jobs
from tillroll.__main__ import main
from tillroll.operators.quality import QualityCheckFailed


def test_second_feed_load_adds_nothing(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.001"
    first = jobs.feed_incremental_load(spark, tables, out_dir=scratch_dir).count()
    again = jobs.feed_incremental_load(spark, tables, out_dir=scratch_dir)
    assert again.count() == first > 0
    assert spark.read.parquet(f"{scratch_dir}/stg_feed_lines").select("_epoch").distinct().count() == 1


def test_quality_report_is_written_before_it_fails(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.001"
    with pytest.raises(QualityCheckFailed):
        jobs.quality_report(spark, tables, out_dir=scratch_dir, raise_on_failure=True)
    report = spark.read.json(f"{scratch_dir}/_reports/validation").first()
    guests = jobs.guest_revenue(spark, tables).first()
    assert (report["checks_total"], len(report["checks"]), report["guest_lines"]) == (27, 27, guests["guest_lines"])


def test_command_fails_on_failed_checks_after_writing_the_report(spark, scratch_dir):
    tables = f"{scratch_dir}/tables"
    ledger(spark).write.parquet(f"{tables}/retail_lines.parquet")
    checks = {r["check_name"]: r["actual_value"] for r in jobs.quality_report(spark, tables).collect()}
    run = ["run", "quality_report", tables, "--set", f"out_dir={scratch_dir}"]
    assert main([*run, "--set", f"expected={json.dumps(checks)}"]) == 0
    assert main(run) == 1
    assert spark.read.json(f"{scratch_dir}/_reports/validation").first()["checks_failed"] > 0
    assert main(["run", "profile_top_values", tables, "--set", "k=2", "--output", f"{scratch_dir}/top"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/top").count() == 2
