"""Identity resolution, household matching and placeholder contact detection for leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadmill.functions.contacts import zip5
from leadmill.functions.parsing import is_flag_set
from leadmill.functions.text import (
    prevent_pushdown,
    contains_any,
    empty_to_null,
    is_present,
)
from leadmill.operators.collapse import first_non_null
from leadmill.operators.components import connected_components
from leadmill.operators.similarity import normalize_text, find_similar_pairs
from leadmill.operators.skew import lookup_join, materialize_for_size_stats, skew_join
from leadmill.plans.leads.cleansing import with_contact_points, with_sale_metrics
from leadmill.rules import DEFAULT_RULES, Rules
from leadmill.sources.dumps import read_dump
from leadmill.sources.files import materialize
from leadmill.sources.outputs import Outputs

# An email or phone shared by more leads than this is a placeholder and is not used for matching.
MAX_LEADS_PER_CONTACT = 25

# Maximum edit distance for names and streets, and the minimum length for a meaningful fuzzy match.
MAX_EDITS = 2
MIN_TEXT_LENGTH = 6

COUNT_SKETCH_WIDTH = 1 << 15


def build_identity_links(deals: DataFrame) -> DataFrame:
    """Build edges (a, b) from each lead to the lowest dealid that shares its email or phone.

    This star topology yields the same connected components as linking all pairs.
    """
    contact_points = F.array_distinct(F.array("email", "home_phone", "secondary_phone"))
    contacts = with_contact_points(deals).select(
        F.col("dealid").alias("a"), F.explode(contact_points).alias("contact")
    )
    contacts = materialize_for_size_stats(contacts.where(F.col("contact").isNotNull()))
    shared = (
        contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), F.count("*").alias("holders"))
        .where(F.col("holders").between(2, MAX_LEADS_PER_CONTACT))
    )
    return (
        lookup_join(contacts, shared, "contact")
        .where(F.col("a") != F.col("b"))
        .select("a", "b")
    )


def with_clusters(leads: DataFrame, edges: DataFrame) -> DataFrame:
    """Add cluster_id (the lowest dealid in the lead's connected component) and cluster_size."""
    components = connected_components(edges).withColumnRenamed("node", "dealid")
    return leads.join(components, "dealid", "left").select(
        *leads.columns,
        F.coalesce("component", "dealid").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def lead_identity_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster leads that are transitively connected by shared emails or phones."""
    deals = read_dump(spark, input_dir, "deals")
    return with_clusters(deals.select("dealid"), build_identity_links(deals))


def merged_lead_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one merged record per identity cluster, plus the lead-to-cluster mapping.

    Name, email and phone each take the first non-null value in dealid order. Sales and opt-outs
    are aggregated across all leads in the cluster.
    """
    outputs = Outputs(spark, output_dir)
    deals = read_dump(spark, input_dir, "deals")
    clusters = with_clusters(deals.select("dealid"), build_identity_links(deals))
    cluster_map = outputs.store(
        "lead_cluster_map", clusters.select("dealid", "cluster_id")
    )
    merged_records = (
        with_sale_metrics(with_contact_points(deals))
        .withColumn("client_name", empty_to_null("client_name"))
        .join(cluster_map, "dealid")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("leads"),
            first_non_null("client_name", "dealid").alias("client_name"),
            first_non_null("email", "dealid").alias("email"),
            first_non_null("home_phone", "dealid").alias("home_phone"),
            F.min("datecr").alias("first_created"),
            F.max("salesdate").alias("last_sale"),
            F.bool_or(is_flag_set("dnc")).alias("opted_out"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return outputs.store("merged_lead_records", merged_records)


def extract_addressees(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return dealid, name, street, zip5 and spelling for leads with a usable name and address.

    spelling is the lowest dealid among leads with the same normalized name, street and ZIP.
    """
    placeholders = [street.replace(" ", "") for street in rules.placeholder_streets]
    address = F.struct(
        normalize_text("client_name").alias("name"),
        normalize_text("street_address").alias("street"),
        zip5("zip_code").alias("zip5"),
    )
    leads = materialize_for_size_stats(
        deals.select("dealid", prevent_pushdown(address).alias("address"))
        .select("dealid", "address.*")
        .where(
            F.col("zip5").isNotNull()
            & (F.length("name") >= MIN_TEXT_LENGTH)
            & (F.length("street") >= MIN_TEXT_LENGTH)
            & ~contains_any("street", placeholders)
        )
    )
    keys = ["zip5", "name", "street"]
    return lookup_join(
        leads, leads.groupBy(*keys).agg(F.min("dealid").alias("spelling")), keys
    )


def find_similar_spellings(addressees: DataFrame) -> DataFrame:
    """Run `find_similar_pairs` on the distinct spellings from `extract_addressees`."""
    spellings = addressees.where(F.col("dealid") == F.col("spelling"))
    return find_similar_pairs(
        spellings, "spelling", "zip5", ("name", "street"), MAX_EDITS
    )


def assign_households(deals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Assign each lead a household_id: the lowest dealid in its cluster of near duplicates.

    Exact duplicates link only to their lowest dealid, which avoids generating all their pairs.
    """
    leads = materialize(extract_addressees(deals, rules))
    duplicates = leads.where(F.col("dealid") != F.col("spelling")).select(
        "dealid", "spelling"
    )
    edges = (
        find_similar_spellings(leads)
        .select("id_a", "id_b")
        .union(duplicates)
        .toDF("a", "b")
    )
    clusters = with_clusters(deals.select("dealid"), edges)
    return clusters.toDF("dealid", "household_id", "household_leads")


def near_duplicate_leads(
    spark: SparkSession, input_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find all lead pairs in the same ZIP whose names and streets are each within edit distance 2.

    Case, spaces and punctuation are ignored. Spellings are deduplicated before comparison, and
    the search has no false negatives.
    """
    leads = materialize(extract_addressees(read_dump(spark, input_dir, "deals"), rules))
    duplicated = (
        leads.where(F.col("dealid") != F.col("spelling")).select("spelling").distinct()
    )
    self_pairs = duplicated.select("spelling", "spelling", F.lit(0), F.lit(0))
    pairs = find_similar_spellings(leads).union(self_pairs)
    for side in ("a", "b"):
        leads_by_spelling = leads.select(
            F.col("spelling").alias(f"id_{side}"), F.col("dealid").alias(f"lead_{side}")
        )
        pairs = skew_join(pairs, leads_by_spelling, f"id_{side}")
    is_canonical_pair = (F.col("id_a") != F.col("id_b")) | (
        F.col("lead_a") < F.col("lead_b")
    )
    return pairs.where(is_canonical_pair).select(
        F.least("lead_a", "lead_b").alias("dealid_a"),
        F.greatest("lead_a", "lead_b").alias("dealid_b"),
        "name_distance",
        "street_distance",
    )


def approx_placeholder_contacts(
    spark: SparkSession, input_dir: str, min_share: float = 0.002, min_leads: int = 3
) -> DataFrame:
    """Find emails, home phones and streets that occur often enough to be placeholders.

    The first pass counts hashed values in a fixed-width sketch. A bucket never undercounts, so the
    second pass only needs to shuffle the values in heavy-hitter buckets, which it counts exactly.
    """
    deals = read_dump(spark, input_dir, "deals")
    threshold = max(min_share * deals.count(), min_leads)
    contact_values = (
        with_contact_points(deals)
        .select("email", "home_phone", F.lower("street_address").alias("street"))
        .unpivot([], None, "field", "contact_value")
        .where(is_present("contact_value"))
        .withColumn(
            "cell", F.pmod(F.xxhash64("contact_value"), F.lit(COUNT_SKETCH_WIDTH))
        )
    )
    # Safe to broadcast: at most COUNT_SKETCH_WIDTH rows for each of the three fields.
    heavy_buckets = (
        contact_values.groupBy("field", "cell")
        .count()
        .where(F.col("count") >= int(threshold))
    )
    return (
        contact_values.join(F.broadcast(heavy_buckets), ["field", "cell"], "left_semi")
        .groupBy("field", "contact_value")
        .agg(F.count("*").alias("leads"))
        .where(F.col("leads") >= int(threshold))
    )
