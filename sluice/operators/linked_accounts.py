"""Groups of user accounts that used the same ip addresses, directly or through other accounts."""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.user_tables import stream_user_records
from sluice.session import new_run_folder

# Addresses of more accounts than this, such as those of a proxy, link nobody.
MOST_ACCOUNTS = 10

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z"


def _ipv6(text: str | None) -> str | None:
    try:
        address = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    return None if address.scope_id else address.exploded


def _one_spelling(texts: pd.Series) -> pd.Series:
    return texts.map(_ipv6, na_action="ignore")


def shared_addresses(records: DataFrame, most_accounts: int = MOST_ACCOUNTS) -> DataFrame:
    """``id`` and ``address`` of all uses of addresses that two to ``most_accounts`` accounts share.

    IPv6 addresses are brought to one spelling, once per distinct text.
    """
    uses = stream_user_records(records).select("id", "ip").distinct()
    is_v4: Column = F.col("ip").rlike(IPV4)
    v4 = uses.where(is_v4).withColumnRenamed("ip", "address")
    v6 = uses.where(F.contains("ip", F.lit(":"))).select("id", F.pandas_udf(_one_spelling, "string")("ip").alias("address"))
    known = v4.unionByName(v6.where("address is not null").distinct())
    shared = known.groupBy("address").agg(F.count("*").alias("n")).where(F.col("n").between(2, most_accounts))
    return known.join(shared.hint("merge"), "address", "left_semi").select("id", "address")


def nearer_groups(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """One round: ``id``, ``group_id`` and whether it ``changed``, for ``groups`` over ``uses`` of addresses.

    All sides grow with the accounts, so the joins shuffle them and send none
    of them to every task.
    """
    at_address = uses.join(groups.hint("merge"), "id").groupBy("address").agg(F.min("group_id").alias("least"))
    least = uses.join(at_address.hint("merge"), "address").groupBy("id").agg(F.min("least").alias("least"))
    of_group = groups.select(F.col("id").alias("least"), F.col("group_id").alias("farther"))
    moved = groups.join(least.hint("merge"), "id").join(of_group.hint("merge"), "least")
    return moved.select("id", F.col("farther").alias("group_id"), (F.col("farther") != F.col("group_id")).alias("changed"))


def linked_accounts(records: DataFrame, most_accounts: int = MOST_ACCOUNTS) -> DataFrame:
    """``id``, ``group_id`` (the group's lowest id) and ``n_accounts`` of every account in a group.

    Each account takes the lowest group id seen at its addresses, and then that
    group's own group id, which halves the way along chains of links.  Rounds are
    written to the shared folder and end when nothing changes.
    """
    spark = records.sparkSession
    folder = new_run_folder(spark, "linked-accounts")
    shared_addresses(records, most_accounts).write.parquet(f"{folder}/uses")
    uses = spark.read.parquet(f"{folder}/uses")
    groups, turn, changed = uses.select("id", F.col("id").alias("group_id")).distinct(), 0, True
    while changed:
        nearer_groups(uses, groups).write.parquet(f"{folder}/{turn}")
        written = spark.read.parquet(f"{folder}/{turn}")
        groups, changed, turn = written.drop("changed"), not written.where("changed").isEmpty(), turn + 1
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("n_accounts"))
    return groups.join(sizes.hint("merge"), "group_id").select("id", "group_id", "n_accounts")
