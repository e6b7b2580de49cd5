import pytest

from salesflow.operators import audit
from salesflow.plans import audit_reports as q
from tests.oracle import assert_same

CASES = [
    ("run_history_steps", q.run_history_steps, q.RUN_HISTORY_STEPS_SQL),
    ("run_history_errors", q.run_history_errors, q.RUN_HISTORY_ERRORS_SQL),
    ("error_history_all", q.error_history_all, q.ERROR_HISTORY_ALL_SQL),
    ("audit_timeline", q.audit_timeline, q.AUDIT_TIMELINE_SQL),
    ("run_outcomes", q.run_outcomes, q.RUN_OUTCOMES_SQL),
    ("overlapping_runs", q.overlapping_runs, q.OVERLAPPING_RUNS_SQL),
    ("run_row_loss", q.run_row_loss, q.RUN_ROW_LOSS_SQL),
    ("step_duration_stats", q.step_duration_stats, q.STEP_DURATION_STATS_SQL),
    ("process_log_duration_check", q.process_log_duration_check, q.PROCESS_LOG_DURATION_CHECK_SQL),
    ("duplicate_log_appends", q.duplicate_log_appends, q.DUPLICATE_LOG_APPENDS_SQL),
    ("slow_step_outliers", q.slow_step_outliers, q.SLOW_STEP_OUTLIERS_SQL),
    ("active_runs_over_time", q.active_runs_over_time, q.ACTIVE_RUNS_OVER_TIME_SQL),
    ("error_message_templates", q.error_message_templates, q.ERROR_MESSAGE_TEMPLATES_SQL),
    ("error_message_counts", q.error_message_counts, q.ERROR_MESSAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, folder, name, query, sql):
    tables = f"{data_root}/{folder}"
    assert_same(query(spark, tables), tables, sql)


def _log(spark, runs):
    rows = [(u, s, e, "write parquet") for u, s, e in runs]
    return spark.createDataFrame(rows, "uuid string, ts_start string, ts_end string, sub_process_name string")


def test_a_run_of_thousands_of_years(spark):
    # Made-up runs; one never ends in practice.
    runs = [("a", "2024-01-01 00:00:00", "9999-12-31 23:59:59"), ("z", "2024-01-01 00:00:00", "2024-01-01 00:00:00")]
    runs += [(f"r{i:03}", f"2024-02-01 {i % 24:02}:{i % 60:02}:00", f"2024-02-02 00:00:{i % 60:02}") for i in range(300)]
    log = _log(spark, runs)
    periods = audit.active_runs_over_time(log).orderBy("period_start").collect()
    assert max(p["active_runs"] for p in periods) == 301 and periods[-1]["active_runs"] == 1
    assert all(p["period_end"] == n["period_start"] and p["active_runs"] != n["active_runs"] for p, n in zip(periods, periods[1:]))
    pairs = audit.overlapping_runs(log, starts_per_bin=7).select("first_uuid", "second_uuid").collect()
    want = {(a[0], b[0]) for a in runs for b in runs if (a[1], a[0]) < (b[1], b[0]) and a[1] < b[2] and b[1] < a[2]}
    assert len(pairs) == len(want) and set(map(tuple, pairs)) == want


def test_messages_that_differ_in_numbers_and_paths_share_a_template(spark):
    # Made-up error messages.
    messages = ["read  /a/b.csv failed at 12:03\n  at x", "read C:\\\\d failed at 5\r\nstack", " \t", ""]
    rows = [("2024-01-05T10:00:00", "u", "p", "s", "d", m) for m in messages] * 2
    df = spark.createDataFrame(rows, "timestamp string, uuid string, process_name string, sub_process_name string, table_destination string, error_message string")
    got = {r["template"]: (r["messages"], r["runs"]) for r in audit.error_message_templates(df).collect()}
    assert got == {"read <*> failed at <*>": (2, 1), "": (2, 1)}
