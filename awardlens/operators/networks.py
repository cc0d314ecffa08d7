"""Group contractors that win awards together, and agencies that file under the same name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from awardlens.functions.keys import PARTY_SEPARATOR, match_key, parties
from awardlens.skew.components import connected_components, with_component_aggregates
from awardlens.skew.joins import as_lookup, join_lookup
from awardlens.sources.scratch import stash


def contractor_networks(df: DataFrame) -> DataFrame:
    """Return each party to a joint award with its network, network size and partner count.

    Each team (the set of parties in a label) is connected as a star graph to avoid generating all pairs.
    """
    joint_awards = df.filter(F.col("contractors").contains(PARTY_SEPARATOR))
    teams = joint_awards.select(parties("contractors").alias("parties")).distinct()
    members = stash(
        teams.withColumns(
            {"team": F.monotonically_increasing_id(), "size": F.size("parties")}
        )
        .withColumn("lead", F.get("parties", 0))
        .filter(F.col("size") > 1)
        .select("team", "size", "lead", F.explode("parties").alias("party"))
    )
    edges = members.filter(F.col("party") != F.col("lead")).select(
        F.col("party").alias("a"), F.col("lead").alias("b")
    )
    networks = with_component_aggregates(
        connected_components(edges).withColumnRenamed("node", "party"),
        F.min("party").alias("network"),
        F.count("*").alias("network_size"),
    )
    return networks.join(_count_partners(members), "party").select(
        "party", "network", "network_size", "partners"
    )


def _count_partners(members: DataFrame) -> DataFrame:
    """Return the exact number of distinct partners for each party.

    Partners in a party's largest team are counted from the team size without being enumerated. For its
    other teams, only members outside the largest team are enumerated, once per pair of teams.
    """
    largest_teams = as_lookup(
        members.groupBy("party")
        .agg(F.max(F.struct("size", F.col("team").alias("home"))).alias("top"))
        .select("party", "top.*")
    )
    memberships = members.select("team", "party")
    other_teams = join_lookup(memberships, largest_teams, ["party"]).filter(
        F.col("team") != F.col("home")
    )
    extra_partners = (
        other_teams.select("home", "team")
        .distinct()
        .join(memberships.toDF("team", "partner"), "team")
        .join(memberships.toDF("home", "partner"), ["home", "partner"], "left_anti")
    )
    extra_counts = (
        other_teams.join(extra_partners, ["home", "team"])
        .groupBy("party")
        .agg(F.count_distinct("partner").alias("further"))
    )
    partner_count = F.col("size") - 1 + F.coalesce("further", F.lit(0))
    return largest_teams.table.join(extra_counts, "party", "left").select(
        "party", partner_count.alias("partners")
    )


def group_agency_aliases(df: DataFrame, min_share_denominator: int = 10) -> DataFrame:
    """Group agency ids that share a name.

    A match key counts for an id if it appears in at least ``1 / min_share_denominator`` of that id's rows.
    This prevents rare placeholder names from linking agencies and bounds the number of keys per id.
    """
    counts = stash(
        df.filter(F.col("entityid").isNotNull())
        .groupBy("entityid", "entityname")
        .agg(F.count("*").alias("rows"))
        .groupBy("entityid", match_key("entityname").alias("key"))
        .agg(F.sum("rows").alias("rows"))
    )
    totals = as_lookup(counts.groupBy("entityid").agg(F.sum("rows").alias("row_count")))
    frequent_key = F.when(
        (F.col("key") != "")
        & (F.col("rows") * min_share_denominator >= F.col("row_count")),
        F.col("key"),
    )
    # Ids and keys are nodes in the same graph. The "#" prefix stops an id from colliding with an all-digit key.
    agencies = stash(
        join_lookup(counts, totals, ["entityid"])
        .groupBy("entityid", "row_count")
        .agg(F.sort_array(F.collect_list(frequent_key)).alias("name_keys"))
        .withColumn("node", F.concat(F.lit("#"), "entityid"))
    )
    edges = agencies.select(
        F.col("node").alias("a"),
        F.explode(F.array_append("name_keys", F.col("node"))).alias("b"),
    )
    groups = with_component_aggregates(
        agencies.join(connected_components(edges), "node"),
        F.min("entityid").alias("group_id"),
        F.count("*").alias("group_size"),
    )
    return groups.select("entityid", "group_id", "group_size", "row_count", "name_keys")
