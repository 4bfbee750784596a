"""Identity resolution: group logins that were used by the same people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.functions.text import UNKNOWN_AGENT, agent_key
from dialtally.operators.components import find_component_roots
from dialtally.operators.skew import with_group_aggregates
from dialtally.storage.folders import checkpoint


def link_logins(*tables: DataFrame) -> DataFrame:
    """Group known agents into connected components of logins linked by a shared person.

    Each table must have ``agent_code`` and ``person_id``. A person's logins are linked to their
    first login in sort order rather than pairwise, so there is at most one edge per login-person
    pair. Each person is counted only on that first login, so a group's distinct person count is
    a simple sum.
    """
    agent = agent_key(F.col("agent_code")).alias("agent")
    all_logins = reduce(
        DataFrame.union, (table.select(agent, "person_id") for table in tables)
    )
    known_logins = checkpoint(all_logins.distinct()).filter(
        F.col("agent") != UNKNOWN_AGENT
    )
    edges = with_group_aggregates(
        known_logins, "person_id", "agent", {"first_agent": (F.min, "agent")}
    )
    roots = find_component_roots(
        edges.select("agent", "first_agent")
    ).withColumnRenamed("node", "agent")
    first_logins = (
        known_logins.dropna().groupBy("person_id").agg(F.min("agent").alias("agent"))
    )

    members = (
        known_logins.select("agent")
        .unionByName(first_logins, allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("agent")
        .agg(
            F.coalesce(F.min("root"), "agent").alias("group_agent"),
            F.count("person_id").alias("persons"),
        )
    )
    size_aggs = {"group_agents": (F.sum, F.lit(1)), "group_persons": (F.sum, "persons")}
    return with_group_aggregates(
        checkpoint(members), "group_agent", "agent", size_aggs
    ).drop("persons")
