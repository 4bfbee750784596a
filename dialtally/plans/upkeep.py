"""Start streaming jobs and refresh incremental tables by name, using the account's sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dialtally.incremental.activity_window import ActivityWindow
from dialtally.incremental.agent_funnel import AgentFunnel
from dialtally.incremental.current_log import CurrentLog
from dialtally.operators import conform
from dialtally.plans.account import AccountSources
from dialtally.streaming.attribution import AttributionStream
from dialtally.streaming.branch_billing import BranchBillingStream
from dialtally.streaming.campaign_funnel import CampaignFunnelStream
from dialtally.streaming.headcount import HeadcountStream
from dialtally.streaming.job import read_table_stream
from dialtally.streaming.review_scores import ReviewScoresStream
from dialtally.streaming.workbook_intake import WorkbookIngestionStream

STREAMS = (
    "funnel",
    "headcount",
    "attribution",
    "review-scores",
    "branch-billing",
    "workbooks",
)
STORES = ("agent-funnel", "current-log", "activity-window")


def start_stream(
    name: str,
    account: AccountSources,
    input_dir: str,
    output_dir: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start or resume one of ``STREAMS``, writing its tables and checkpoints to ``output_dir``.

    Reads Parquet files from ``<input_dir>/<table>/`` and workbooks from ``<input_dir>/<source>/``.
    ``account`` provides the settings and lookup tables.
    """
    job_args = (account.spark, output_dir, account.settings, every)

    def read_stream(table: str) -> DataFrame:
        return read_table_stream(account.spark, table, f"{input_dir}/{table}")

    match name:
        case "funnel":
            return CampaignFunnelStream(*job_args).start(
                read_stream("agent_activity"), account.routes
            )
        case "headcount":
            return HeadcountStream(*job_args).start(
                read_stream("agent_activity"), account.routes
            )
        case "attribution":
            activity = read_stream("agent_activity")
            sales = read_stream("agent_sales")
            return AttributionStream(*job_args).start(activity, sales, account.routes)
        case "review-scores":
            return ReviewScoresStream(*job_args).start(read_stream("call_reviews"))
        case "branch-billing":
            return BranchBillingStream(*job_args).start(read_stream("client_log"))
        case "workbooks":
            return WorkbookIngestionStream(*job_args).start(input_dir)
    raise ValueError(f"{name} is none of {STREAMS}")


def refresh_store(
    name: str, account: AccountSources, store_dir: str, load_id: int | None = None
) -> None:
    """Refresh one of ``STORES`` in ``store_dir``. The operation is idempotent.

    The activity window treats the account's tables as a full snapshot; the other stores treat them
    as one incremental load. The agent funnel requires a ``load_id`` and skips any load it has
    already processed.
    """
    match name:
        case "agent-funnel":
            if load_id is None:
                raise ValueError("The agent funnel needs the id of the load")
            AgentFunnel(account.spark, store_dir).add(account.activity, load_id)
        case "current-log":
            raw_log = account.raw("client_log", needing=["branch_id", "loaded_at"])
            conformed_log = conform.client_log(
                raw_log, account.settings, keep=["loaded_at"]
            )
            CurrentLog(account.spark, store_dir).upsert(conformed_log)
        case "activity-window":
            ActivityWindow(account.spark, store_dir).refresh(account.activity)
        case _:
            raise ValueError(f"{name} is none of {STORES}")
