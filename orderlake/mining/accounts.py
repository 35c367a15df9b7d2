"""Entity resolution for customer accounts that likely belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, when

from orderlake.operators.components import components_by_shared_key
from orderlake.orders.documents import FULL_ZIP_CODE
from orderlake.sources.scratch import save


def find_linked_accounts(documents: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by orders with the same age and full zip code."""
    age = col("customer.profile.age")
    zip_code = col("customer.shipping_address.zip_code")
    has_match_key = age.isNotNull() & zip_code.rlike(FULL_ZIP_CODE)
    match_key = when(has_match_key, concat_ws(" ", zip_code, age))
    node_keys = documents.select(
        col("customer.customer_id").alias("node"), match_key.alias("key")
    )
    components = save(components_by_shared_key(node_keys))
    groups = components.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    accounts = node_keys.select("node").dropna().distinct()
    return accounts.join(
        components.join(save(groups), "component"), "node", "left"
    ).select(
        col("node").alias("customer_id"),
        coalesce("first", "node").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
