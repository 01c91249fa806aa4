"""Identity resolution: group customer ids that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.components import connected_components
from ordersieve.operators.lookup import LookupJoin, join_dimension
from ordersieve.operators.skew import origin
from ordersieve.sources.workspace import stage

REGISTRATION_DETAILS = ("name", "country", "signup_date")


def resolve_identities(raw_customers: DataFrame) -> DataFrame:
    """Group customer ids into connected components by matching registration details.

    Return each id with its ``group_id`` (the minimum id in the component) and ``group_size``.
    """
    customers_df = raw_customers.filter(F.col("customer_id").isNotNull())
    members_df = connected_components(_build_identity_edges(customers_df)).toDF(
        "customer_id", "group_id"
    )
    sizes_df = members_df.groupBy("group_id").agg(F.count("*").alias("group_size"))
    groups_df = LookupJoin.measure(members_df, members_df, "group_id").join(
        members_df, sizes_df, "inner", spread_by="customer_id"
    )
    return (
        customers_df.select("customer_id")
        .distinct()
        .join(groups_df, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
        .fillna({"group_size": 1})
    )


def _build_identity_edges(customers: DataFrame) -> DataFrame:
    """Link each id to the minimum id with matching details, giving one edge per row regardless of group size."""
    details = F.array(
        *[F.lower(F.trim(F.coalesce(name, F.lit("")))) for name in REGISTRATION_DETAILS]
    )
    complete_df = customers.filter(~F.array_contains(details, ""))
    registrations_df = complete_df.select(
        "customer_id", F.to_json(details).alias("details")
    )
    shared_details_df = (
        registrations_df.groupBy("details")
        .agg(
            F.min("customer_id").alias("least_id"),
            F.max("customer_id").alias("greatest_id"),
        )
        .filter(F.col("least_id") < F.col("greatest_id"))
        .drop("greatest_id")
    )
    with_origin_df = registrations_df.select("*", origin("customer_id"))
    edges_df = join_dimension(
        with_origin_df,
        stage(shared_details_df, "shared-details"),
        "details",
        "inner",
        spread_by="origin",
    )
    return edges_df.select("customer_id", "least_id")
