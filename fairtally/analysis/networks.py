"""Graph analyses: entity resolution for customers who rotate contact details, and managers who share phone lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
)

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.operators.components import connected_components
from fairtally.operators.joins import join_summary
from fairtally.operators.per_key import drop_frequent_keys
from fairtally.plans.applications import application_cooldown, get_rewarded_applications
from fairtally.plans.directory import CONTACT_COLUMNS
from fairtally.plans.filings import get_scorable_filings
from fairtally.sources.warehouse import Source, Warehouse, open_warehouse
from fairtally.workspace import materialize


def _linked_applicants(warehouse: Warehouse) -> DataFrame:
    """Return ``applicant_id`` and ``cluster_id`` for applicants who share a contact with another at the same bank.

    Applicants who share a contact are linked to its lowest applicant id (the hub) rather than pairwise. The
    graph therefore has only hubs as nodes, with edges from applicants whose two contacts are both shared.
    """
    applicants = warehouse["applicants"].withColumnRenamed("id", "applicant_id")
    contacts = applicants.unpivot(
        ["applicant_id", "bank_id"], list(CONTACT_COLUMNS), "kind", "contact"
    ).dropna()
    contact_key = ["contact", "kind", "bank_id"]
    hubs = contacts.groupBy(*contact_key).agg(
        F.min("applicant_id").alias("hub"), count("*").alias("sharers")
    )
    shared_contacts = join_summary(
        contacts, hubs.filter(col("sharers") > 1), contact_key, "inner"
    )
    linked = shared_contacts.groupBy("applicant_id", "bank_id").agg(
        F.min("hub").alias("node"), F.max("hub").alias("other")
    )
    linked = materialize(linked)
    # Edges never cross banks, so rebalancing by bank keeps most clusters in one partition. Large banks are still split.
    edges = (
        linked.filter(col("node") != col("other"))
        .hint("rebalance", "bank_id")
        .select("node", "other")
    )
    with_roots = linked.join(connected_components(edges), "node", "left")
    return with_roots.select(
        "applicant_id", coalesce("root", "node").alias("cluster_id")
    )


def identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each applicant to a cluster of same-bank records transitively linked by shared phones or ID cards."""
    warehouse = open_warehouse(spark, source)
    linked = _linked_applicants(warehouse)
    with_sizes = join_summary(
        linked, linked.groupBy("cluster_id").count(), ["cluster_id"]
    )
    all_applicants = warehouse["applicants"].select(col("id").alias("applicant_id"))
    return all_applicants.join(with_sizes, "applicant_id", "left").select(
        "applicant_id",
        coalesce("cluster_id", "applicant_id").alias("cluster_id"),
        coalesce("count", lit(1)).alias("cluster_size"),
    )


def linked_identity_repeats(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Find rewarded applications that a cooldown per identity cluster would reject, with the blocking application."""
    warehouse = open_warehouse(spark, source)
    rewarded = get_rewarded_applications(
        warehouse, config, config.since_start, "applicant_id"
    )
    # Unlinked applicants have a single phone, so the standard cooldown already covers them.
    clustered = rewarded.join(_linked_applicants(warehouse), "applicant_id")
    history = materialize(
        clustered.select("task_id", "manager_id", "bank_id", "cluster_id", "applied_at")
    )
    flagged = application_cooldown(config).flag(
        history, {"cluster": ["bank_id", "cluster_id"]}
    )
    return flagged.filter(~col("cluster_kept")).select(
        "task_id",
        "manager_id",
        "cluster_id",
        col("cluster_previous.task_id").alias("blocking_task_id"),
        col("cluster_gap_days").alias("gap_days"),
    )


def manager_phone_rings(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    max_filers: int = 5,
    min_shared: int = 3,
) -> DataFrame:
    """Detect rings of creators who share phone lists.

    Two creators are partners if they filed at least ``min_shared`` of the same phones, and a ring is a connected
    component of the partner graph. Phones with more than ``max_filers`` creators are treated as placeholders
    and excluded, so each phone yields at most ten pairs by default.
    """
    phone_filers = (
        get_scorable_filings(open_warehouse(spark, source), config)
        .select("phone", "c_user")
        .dropna()
        .distinct()
    )
    shared_phones = drop_frequent_keys(
        phone_filers, ["phone"], max_filers, "n_filers"
    ).filter(col("n_filers") > 1)
    filers = shared_phones.groupBy("phone").agg(collect_list("c_user").alias("filers"))
    pairs = filers.select("filers", explode("filers").alias("one")).select(
        "one", explode("filers").alias("other")
    )
    pair_counts = (
        pairs.filter(col("one") < col("other")).groupBy("one", "other").count()
    )
    edges = materialize(pair_counts.filter(col("count") >= min_shared).drop("count"))

    by_node = edges.select(explode(array("one", "other")).alias("node")).groupBy("node")
    with_roots = by_node.agg(count("*").alias("n_partners")).join(
        connected_components(edges), "node", "left"
    )
    rings = with_roots.select(
        col("node").alias("c_user"),
        coalesce("root", "node").alias("ring_id"),
        "n_partners",
    )
    ring_sizes = rings.groupBy("ring_id").agg(count("*").alias("ring_size"))
    return join_summary(rings, ring_sizes, ["ring_id"]).select(
        "c_user", "ring_id", "ring_size", "n_partners"
    )
