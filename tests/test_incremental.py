"""Tests that incremental loads are idempotent and independent of load order."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from dialtally.incremental.activity_window import ActivityWindow
from dialtally.incremental.agent_funnel import AgentFunnel
from dialtally.incremental.current_log import CurrentLog
from dialtally.plans.upkeep import refresh_store
from dialtally.settings import DEFAULT_SETTINGS
from tests import builders as build
from tests.comparison import assert_same_rows


def build_activity(spark, *periods, settings=DEFAULT_SETTINGS):
    rows = [build.activity(period=period) for period in periods]
    return build.account(spark, settings, agent_activity=rows).activity


def test_funnel_applies_each_load_exactly_once_in_any_order(spark, tmp_path):
    store = AgentFunnel(spark, str(tmp_path))
    periods_by_load = {1: [202511, 202512], 2: [202512, 202512], 3: [202601]}
    for load_id in (1, 3, 2, 3):
        store.add(build_activity(spark, *periods_by_load[load_id]), load_id)
    assert_same_rows(
        store.since(1).select("period", "attempts", "status"),
        [(202511, 10, "unchanged"), (202512, 30, "updated"), (202601, 10, "inserted")],
    )


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_upsert_replaces_entire_row_with_latest_record(spark, tmp_path, order):
    later_load_time = datetime(2026, 2, 1)
    loads = [
        [
            build.make_log_row(advance_ops=9.0, refi_ops=9.0),
            build.make_log_row(branch_id=2, refi_ops=5.0),
        ],
        [
            build.make_log_row(refi_ops=1.0, loaded_at=later_load_time),
            build.make_log_row(branch_id=2, advance_ops=1.0),
        ],
    ]
    for index in order:
        refresh_store(
            "current-log", build.account(spark, client_log=loads[index]), str(tmp_path)
        )
    current_df = CurrentLog(spark, str(tmp_path)).read()
    assert_same_rows(
        current_df.select("branch_id", "advance_ops", "refi_ops"),
        [(1, 0.0, 1.0), (2, 1.0, 0.0)],
    )


def test_advancing_window_updates_only_changed_partitions(spark, tmp_path):
    store = ActivityWindow(spark, str(tmp_path))
    february_settings = replace(DEFAULT_SETTINGS, run_date=date(2026, 2, 10))
    store.refresh(
        build_activity(spark, 202502, 202506, 202602, settings=february_settings)
    )
    folders_before = store.table.live_folders()
    march_df = build_activity(spark, 202502, 202506, 202602, 202602, 202603)

    assert_same_rows(
        store.refresh(march_df),
        [
            (202502, "dropped", 1, 0, 0),
            (202506, "kept", 1, 1, 10),
            (202602, "refreshed", 1, 2, 20),
            (202603, "added", 0, 1, 10),
        ],
    )
    assert_same_rows(store.table.read(), march_df)
    [unchanged_folder] = folders_before & store.table.live_folders()
    assert unchanged_folder.endswith("202506")

    files_before_rerun = sorted(tmp_path.rglob("*"))
    assert {row.action for row in store.refresh(march_df).collect()} == {"kept"}
    assert sorted(tmp_path.rglob("*")) == files_before_rerun


def test_product_remapping_refreshes_only_affected_partitions(spark, tmp_path):
    rows = [build.activity(product_id=build.MAIN_CARD), build.activity(period=202602)]
    orders = [
        {"product_id": build.MAIN_CARD, "ot": 102},
        {"product_id": build.ADVANCE, "ot": 104},
    ]
    store = ActivityWindow(spark, str(tmp_path))
    store.refresh(build.account(spark, agent_activity=rows).activity)
    remapped_df = build.account(spark, agent_activity=rows, work_orders=orders).activity
    actions_df = store.refresh(remapped_df).select("period", "action")
    assert_same_rows(actions_df, [(202601, "refreshed"), (202602, "kept")])
    assert_same_rows(store.table.read(), remapped_df)


def test_same_day_loads_accumulate_and_duplicate_load_id_warns(spark, tmp_path, caplog):
    for load_id, attempts in [(1, 10), (2, 7), (2, 7)]:
        account = build.account(
            spark, agent_activity=[build.activity(attempts=attempts)]
        )
        refresh_store("agent-funnel", account, str(tmp_path), load_id)
    assert AgentFunnel(spark, str(tmp_path)).since(0).first().attempts == 17
    assert caplog.text.count("Skipping load") == 1
    with pytest.raises(ValueError, match="id of the load"):
        refresh_store("agent-funnel", account, str(tmp_path))
