"""Entity resolution for businesses registered under multiple company ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.functions import labels
from cardtide.functions.text import name_match_key
from cardtide.operators.activity import drop_null_companies
from cardtide.operators.graph import connected_components, link_to_min_node
from cardtide.operators.relational import lookup, union_all
from cardtide.rules import Rules
from cardtide.sources.workspace import materialize


def find_alias_groups(companies: DataFrame, cards: DataFrame) -> DataFrame:
    """Group companies linked by shared names or cards, returning each id with its group's minimum id and size."""
    company_ids = drop_null_companies(companies).select("company_id").distinct()
    card_owners = cards.select("card_id", "company_id").dropna().distinct()
    # Nearly every card has a single owner; filtering those out first keeps the join to the company ids small.
    shared_cards = (
        card_owners.groupBy("card_id")
        .count()
        .filter(F.col("count") > 1)
        .select("card_id")
    )
    shared_card_owners = lookup(
        lookup(card_owners, shared_cards, ["card_id"], "inner"),
        company_ids,
        ["company_id"],
        "inner",
    )
    node = F.col("company_id").alias("node")
    match_keys = union_all(
        [
            companies.select(
                node,
                F.concat(F.lit("name:"), name_match_key(F.col("company_name"))).alias(
                    "clue"
                ),
            ),
            shared_card_owners.select(
                node, F.concat(F.lit("card:"), "card_id").alias("clue")
            ),
        ]
    )
    components = connected_components(
        link_to_min_node(materialize(match_keys.dropna().distinct()), "clue")
    )

    group_sizes = components.groupBy(F.col("parent").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    alias_groups = company_ids.join(
        components.withColumnRenamed("node", "company_id"), "company_id", "left"
    ).select("company_id", F.coalesce("parent", "company_id").alias("group_id"))
    return lookup(alias_groups, group_sizes, ["group_id"]).fillna({"group_size": 1})


def compute_business_flags(
    alias_groups: DataFrame, company_status: DataFrame, rules: Rules
) -> DataFrame:
    """Compute total and churned registration counts and a business-level churn flag for each alias group."""
    return (
        alias_groups.join(company_status, "company_id")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("registrations"),
            F.count_if(F.col("churn_flag") == labels.CHURNED).alias(
                "churned_registrations"
            ),
            F.min("first_txn_date").alias("first_txn_date"),
            F.max("last_txn_date").alias("last_txn_date"),
            labels.churn_flag(F.min("days_since_last_txn"), rules).alias("churn_flag"),
        )
    )
