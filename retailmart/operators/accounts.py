"""Customer accounts that belong together.

Two accounts are linked when they share an email address or a phone number.
Each contact links its accounts to the smallest of their ids, so a number that
very many accounts share costs one link per account, not one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.functions.text import strip_unicode
from retailmart.operators.components import connected_components

#: Fewest digits of a phone number that tells accounts apart.
PHONE_DIGITS = 7


def linked_accounts(customers: DataFrame) -> DataFrame:
    """customer_id, group_id (the smallest id of its group) and accounts (ids in
    the group) for each distinct id among ``customers``."""
    email = F.lower(strip_unicode(F.col("email")))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    contacts = customers.select("customer_id", F.explode(F.array(
        F.when(F.contains(email, F.lit("@")), F.concat(F.lit("email "), email)),
        F.when(F.length(phone) >= PHONE_DIGITS, F.concat(F.lit("phone "), phone)),
    )).alias("contact")).where("contact is not null").distinct()
    first = contacts.groupBy("contact").agg(F.min("customer_id").alias("first"))
    groups = connected_components(contacts.join(first, "contact"), "customer_id", "first")
    placed = customers.select("customer_id").distinct().join(
        groups.withColumnRenamed("node", "customer_id"), "customer_id", "left",
    ).select("customer_id", F.coalesce("root", "customer_id").alias("group_id"))
    return placed.join(placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts")), "group_id").select(
        "customer_id", "group_id", "accounts")
