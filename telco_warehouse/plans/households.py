"""Households and review samples of subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import is_active, normalized
from ..operators.graph import connected_components, link_values, shared_value_edges
from ..operators.sampling import stratified_sample
from ..operators.storage import stored


def household_groups(subscriber: DataFrame) -> DataFrame:
    """Per subscriber row: its household (the smallest sid connected to it
    through a shared address, phone number or normalized e-mail) and the
    household's size."""
    email = normalized("email")
    links = {
        "add_id": F.col("add_id"),
        "mob": F.col("mob"),
        "email": F.when(email != F.lit(""), email),
    }
    ids = subscriber.select(F.col("sid").alias("id"))
    linked = connected_components(shared_value_edges(link_values(subscriber, "sid", links)))
    groups = stored(ids.join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("component")), "households")
    sizes = stored(groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")), "household-sizes")
    return groups.join(sizes, "component").select(F.col("id").alias("sid"), F.col("component").alias("group_id"), "group_size")


def stratified_subscriber_sample(details: DataFrame, share: float = 0.01, seed: int | None = None) -> DataFrame:
    """About ``share`` of the active subscribers of every country: exactly
    max(1, round(n * share)) rows from a country of n active rows."""
    active = details.where(is_active("active_flag"))
    size = F.greatest(F.lit(1), F.round(F.col("n") * F.lit(share)))
    return stratified_sample(active, "country", size, seed=seed, tiebreak=["subscriberid"])
