"""Tests for streaming jobs with late and duplicate rows, restarts, and batch replay after a crash."""

from decimal import Decimal

import pyarrow.parquet as pq

from sparkwrangle import streaming
from sparkwrangle.sources.tables import SCHEMAS
from sparkwrangle.streaming import budget_burn
from tests.support import (
    build_arrow_table,
    assert_rows,
    day,
    frame,
    moment,
    physical_plan,
)

JANUARY = moment("2023-01-10")
FEBRUARY = moment("2023-02-10")
MARCH = moment("2023-03-10")


def run_stream_with_replays(
    spark, tmp_path, table_name, columns, input_batches, start_query
):
    """Restart the query for each input batch, deleting each commit once to simulate a crash just after the writes."""
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()

    def run_query():
        query = start_query(
            streaming.read_landing_folder(spark, str(landing_dir), table_name),
            str(output_dir),
        )
        query.awaitTermination()
        return [progress.batchId for progress in query.recentProgress]

    batch_ids = []
    for batch_id, rows in enumerate(input_batches):
        records = [dict(zip(columns.split(), row)) for row in rows]
        pq.write_table(
            build_arrow_table(table_name, records), landing_dir / f"{batch_id}.parquet"
        )
        batch_ids += run_query()
        for commit_file in (output_dir / "progress" / "commits").glob(f"*{batch_id}*"):
            commit_file.unlink()
    assert batch_ids + run_query() == [0, 0, 1, 1]
    return str(output_dir)


def test_older_change_only_fills_fields_unset_by_newer_changes(spark, tmp_path):
    input_batches = [
        [(2, 1, MARCH, "won", None), (4, 2_000_000, JANUARY, None, None)],
        [
            (9, 1, JANUARY, "new", Decimal("5.00")),
            (1, 1, MARCH, "lost", None),
            (3, 1, MARCH, "", None),
        ],
    ]
    columns = "change_id deal_id changed_at stage amount"
    output_dir = run_stream_with_replays(
        spark,
        tmp_path,
        "crm_deals",
        columns,
        input_batches,
        streaming.follow_deal_state,
    )
    assert_rows(
        streaming.read_deal_state(spark, output_dir),
        [
            (1, None, "", None, Decimal("5.00"), 4, MARCH),
            (2_000_000, None, None, None, None, 1, JANUARY),
        ],
    )


def test_older_file_does_not_overwrite_newer_version(spark, tmp_path):
    input_batches = [
        [(5, "a", "text/csv", FEBRUARY, "x"), (6, "a", "image/png", MARCH, "x")],
        [
            (1, "a", "text/csv", JANUARY, ""),
            (4, "a", "text/plain", FEBRUARY, "\ufeff\r\nx\n \n"),
            (7, "a", "text/csv", MARCH),
        ],
    ]
    columns = "file_id file_name mime_type modified_at body"
    output_dir = run_stream_with_replays(
        spark,
        tmp_path,
        "drive_files",
        columns,
        input_batches,
        streaming.follow_newest_files,
    )
    assert_rows(
        streaming.read_newest_files(spark, output_dir), [(None, "a", 4, FEBRUARY, 2, 3)]
    )
    unreadable_df = spark.read.parquet(f"{output_dir}/unreadable").select(
        "file_id", "reason"
    )
    assert_rows(unreadable_df, [(6, "not a text file"), (7, "no content")])


def test_lead_intake_deduplicates_within_and_across_batches(spark, tmp_path):
    # The lead records are synthetic.
    duplicate_lead = (
        1,
        7,
        "site",
        JANUARY,
        '{"name":null,"full_name":"Аня","phone":75000000001}',
    )
    malformed_lead = (2, 7, "site", MARCH, "[")
    input_batches = [
        [duplicate_lead, duplicate_lead, malformed_lead],
        [
            duplicate_lead,
            malformed_lead,
            (3, 8, "photo", MARCH, '{"a":1}'),
            (4, 7, "site", MARCH, "{}"),
        ],
    ]
    projects_df = frame(spark, "project_id long, client string", [(7, "Альфа")])
    output_dir = run_stream_with_replays(
        spark,
        tmp_path,
        "lead_records",
        "lead_id project_id feed received_at payload",
        input_batches,
        lambda leads_df, output_dir: streaming.follow_lead_intake(
            leads_df, projects_df, output_dir
        ),
    )
    assert_rows(
        streaming.read_leads(spark, output_dir),
        [
            (1, "site", JANUARY, "Альфа", "Аня", "5000000001", 3),
            (3, "photo", MARCH, None, None, None, 1),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{output_dir}/quarantine").select("lead_id", "payload"),
        [(2, "[")],
    )


def test_weekly_calls_include_late_rows_and_exclude_duplicates(spark, tmp_path):
    duplicate_call = (1, JANUARY, JANUARY, 30, True)
    input_batches = [
        [duplicate_call, (2, MARCH, MARCH, None, None)],
        [
            duplicate_call,
            (3, JANUARY, MARCH, 5, False),
            (4, moment("2024-01-01"), MARCH),
        ],
    ]
    columns = "call_id started_at received_at talk_seconds is_target"
    output_dir = run_stream_with_replays(
        spark,
        tmp_path,
        "call_log",
        columns,
        input_batches,
        streaming.follow_weekly_calls,
    )
    assert_rows(
        streaming.read_weekly_calls(spark, output_dir),
        [(None, day("2023-01-12"), 2, 1, 35, 1), (None, day("2023-03-16"), 1, 0, 0, 0)],
    )
    assert "RocksDB" in (tmp_path / "out" / "progress" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_restated_spend_replaces_earlier_version(spark, tmp_path):
    input_batches = [
        [
            (1, 7, 1, "2023-01-05", "100", FEBRUARY),
            (2, 7, 1, "2023-01-06", "10", FEBRUARY),
            (3, 7, 1, "2023-02-01", "5", MARCH),
        ],
        [
            (4, 7, 1, "2023/1/5", "40", MARCH),
            (5, 7, 1, "2023-01-06", "999", JANUARY),
            (6, 7, None, "2023-01-07", "9", MARCH),
        ],
    ]
    plans_df = frame(
        spark, SCHEMAS["media_plans"], [(1, 7, day("2023-01-20"), None, 200.0)]
    )
    output_dir = run_stream_with_replays(
        spark,
        tmp_path,
        "ad_stats",
        "row_id project_id campaign_id stat_date spend loaded_at",
        input_batches,
        lambda stats_df, output_dir: streaming.follow_budget_burn(
            stats_df, plans_df, output_dir
        ),
    )
    assert_rows(
        streaming.read_budget_burn(spark, output_dir),
        [
            (7, day("2023-01-01"), 50, day("2023-01-06"), 200.0, 0.25),
            (7, day("2023-02-01"), 5, day("2023-02-01"), None, None),
        ],
    )


def test_rows_scanned_per_large_batch_stay_constant_as_monthly_data_grows(
    spark, tmp_path, monkeypatch
):
    original_scan = budget_burn._nearby_figures
    scans = []
    monkeypatch.setattr(
        budget_burn,
        "_nearby_figures",
        lambda *args: scans.append(original_scan(*args)) or scans[-1],
    )
    (tmp_path / "landing").mkdir()
    for load_day in range(2, 6):
        base_record = {"row_id": load_day, "spend": str(load_day), "loaded_at": MARCH}
        daily_records = [
            base_record | {"stat_date": f"2023-01-{stat_day}"}
            for stat_day in (load_day - 1, load_day)
        ]
        records = [
            record | {"campaign_id": campaign_id}
            for record in daily_records
            for campaign_id in range(5_000)
        ]
        pq.write_table(
            build_arrow_table("ad_stats", records),
            tmp_path / "landing" / f"{load_day}.parquet",
        )
    stats_df = streaming.read_landing_folder(
        spark, str(tmp_path / "landing"), "ad_stats", files_per_batch=1
    )
    streaming.follow_budget_burn(
        stats_df, frame(spark, SCHEMAS["media_plans"], []), str(tmp_path)
    ).awaitTermination()
    assert_rows(
        streaming.read_budget_burn(spark, str(tmp_path)).select("spend"),
        [(5_000 * (2 + 3 + 4 + 5 + 5),)],
    )
    assert [scan.count() for scan in scans[1:]] == [
        5_000
    ] * 3 and "In(stat_day" in physical_plan(scans[-1])
