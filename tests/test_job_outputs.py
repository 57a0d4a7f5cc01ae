"""Tests for job side outputs: quarantine tables, reports, saved files and the state needed to resume."""

import hashlib
import io
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import count

from sparkwrangle import sources
from sparkwrangle.cli import main
from sparkwrangle.plans import (
    ad_stats,
    ad_stats_sql,
    leads,
    shaping,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    moment,
    to_tuples,
    write_tables,
)

NOON = moment("2023-01-02 12:00")


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def stored(spark, out):
    return lambda name, *columns: spark.read.parquet(str(out / name)).select(
        *columns or "*"
    )


def make_drive_file(file_id, body, mime_type="text/csv"):
    identifiers = {
        "file_id": file_id,
        "project_id": file_id,
        "file_name": "spend_1.csv",
    }
    return {**identifiers, "mime_type": mime_type, "modified_at": NOON, "body": body}


def test_every_input_row_is_repaired_or_quarantined(spark, odd_dir, out, stored):
    ad_stats.ad_stats_repair(spark, odd_dir, str(out))
    output_ids_df = stored("typed", "row_id").union(stored("quarantine", "row_id"))
    assert_matches_sql(output_ids_df, "SELECT row_id FROM ad_stats", odd_dir)
    assert_rows(
        stored("quarantine", "reason").distinct(),
        [("no campaign",), ("no readable date",)],
    )


def test_upsert_handles_replayed_and_out_of_order_batches(spark, odd_dir, out, stored):
    stats_df = sources.read_table(spark, odd_dir, "ad_stats")
    for batch_df in (
        stats_df.filter("loaded_at >= '2023-01-02'"),
        stats_df,
        stats_df.filter("loaded_at < '2023-01-02'"),
    ):
        ad_stats.upsert_stats(batch_df, str(out))
    assert_matches_sql(
        ad_stats.stats_table(spark, str(out)).read(),
        ad_stats_sql.CURRENT_STATS,
        odd_dir,
    )
    assert stored("quarantine").count() == ad_stats.get_invalid_stats(stats_df).count()


def test_scheduled_reload_can_be_rerun_from_cli(spark, odd_dir, out):
    ad_stats.rolling_period_reload(spark, odd_dir, str(out))
    command = ["reload_recent_periods", f"data_dir={odd_dir}", f"out_dir={out}"]
    assert main([*command, "as_of=2023-03-15"]) == 0
    assert main([*command, f"result={out}/as_of_yesterday"]) == 0
    assert_matches_sql(
        spark.read.parquet(f"{out}/as_of_yesterday"),
        ad_stats_sql.RELOADED_STATS,
        odd_dir,
    )


def test_schema_drift_is_reported_without_failing_jobs(
    spark, odd_dir, tmp_path, caplog
):
    stats_df = sources.read_table(spark, odd_dir, "ad_stats")
    stats_df.withColumnRenamed("spend", "cost").write.parquet(
        f"{tmp_path}/ad_stats.parquet"
    )
    repaired_df = ad_stats.ad_stats_repair(spark, str(tmp_path))
    assert_rows(
        repaired_df.agg(count("*"), count("spend")),
        [(ad_stats.dated_stats(stats_df).count(), 0)],
    )
    assert "extra columns: ['cost']; missing columns: ['spend']" in caplog.text
    with pytest.warns(UserWarning, match="spend"):
        assert shaping.cast_columns(spark, str(tmp_path)).count() == stats_df.count()


def test_streaming_job_runs_from_cli(spark, odd_dir, out, stored):
    arguments = [
        "table=crm_deals",
        f"landing_dir={odd_dir}/crm_*",
        f"result={out}/result",
    ]
    assert (
        main(["follow_table", f"data_dir={odd_dir}", f"out_dir={out}", *arguments]) == 0
    )
    expected_sql = (
        "SELECT deal_id, count(*) AS n_changes FROM crm_deals GROUP BY deal_id"
    )
    assert_matches_sql(stored("result", "deal_id", "n_changes"), expected_sql, odd_dir)


def test_lead_feeds_append_is_idempotent_and_stores_dropped_data(
    spark, tmp_path, out, stored
):
    # The leads are synthetic.
    payloads = [
        ("social", '{"email":"a@x.example","rooms":2}'),
        ("photo", '{"email":null}'),
        ("photo", "[]"),
    ]
    records = [
        {"lead_id": n, "feed": feed, "received_at": NOON, "payload": text}
        for n, (feed, text) in enumerate(payloads)
    ]
    data_dir = write_tables(tmp_path, lead_records=records)
    for _ in range(2):
        assert_rows(
            leads.lead_feeds_append(spark, data_dir, str(out)).select("lead_id"),
            [(0,), (1,)],
        )
    assert_rows(stored("feed_columns"), [("email", True, True), ("rooms", True, False)])
    assert_rows(
        stored("dropped_values", "lead_id", "key", "value"), [(0, "rooms", "2")]
    )
    assert_rows(stored("quarantine", "lead_id", "payload"), [(2, "[]")])


def test_wide_lead_tables_have_one_column_per_key(spark, odd_dir, out, stored):
    leads.lead_records_to_table(spark, odd_dir, f"{out}/text")
    leads.flatten_records_typed(spark, odd_dir, f"{out}/typed")
    expected = {
        "never": "string",
        "Phone_2": "string",
        "a.b c`": "double",
        "id": "bigint",
        "consent": "boolean",
    }
    assert expected.items() <= dict(stored("typed/leads").dtypes).items()
    assert stored("text/leads").columns == stored("typed/leads").columns
    output_ids_df = stored("text/leads", "lead_id").union(
        stored("text/quarantine", "lead_id")
    )
    assert_matches_sql(
        output_ids_df,
        "SELECT DISTINCT lead_id FROM lead_records WHERE payload IS DISTINCT FROM '{}'",
        odd_dir,
    )
