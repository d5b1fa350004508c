"""The sales books as a star schema: a fact table with keyed client and service dimensions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from libreta.operators.keys import registered_keys
from libreta.sources import lake

CLIENT = ("workbook", "client_name")
SERVICE = ("business_line", "style")


@dataclass(frozen=True)
class StarSchema:
    """The three stored tables."""

    sales: DataFrame
    clients: DataFrame
    services: DataFrame


def _keyed(df: DataFrame, keys: DataFrame, members: tuple[str, ...]) -> DataFrame:
    same = [df[c].eqNullSafe(keys[c]) for c in members]
    return df.join(keys, same, "left").drop(*[keys[c] for c in members])


def build_star(sales: DataFrame, dim_clients: DataFrame, root: str) -> StarSchema:
    """Store the dimensions and then the facts under ``root``; every key of a fact is in its dimension.

    Keys come from registries under ``root``, so a rerun there keeps them and numbers new clients
    and services only. A client named on very many sales is one key of the join, which adaptive
    execution splits. Raises before the facts are committed if a key is missing from its dimension.
    """
    sales = lake.store_table(sales.select("business_line", "workbook", "row_no", "client_name", "style",
                                          "transaction_date", "price_clp"), root, "_ledger")
    clients = registered_keys(sales, CLIENT, "client_key", root, "client_keys")
    services = registered_keys(sales, SERVICE, "service_key", root, "service_keys")
    dim_client = lake.store_table(_keyed(dim_clients, clients, CLIENT)
                                  .select("client_key", *dim_clients.columns), root, "dim_client")
    dim_service = lake.store_table(_keyed(sales.select(*SERVICE).distinct(), services, SERVICE)
                                   .select("service_key", *SERVICE), root, "dim_service")
    facts = _keyed(_keyed(sales, clients, CLIENT), services, SERVICE).select(
        "business_line", "workbook", "row_no", "client_key", "service_key", "transaction_date", "price_clp")
    version = lake.new_version()
    facts.write.parquet(f"{lake.table_path(root, 'fct_sales')}/v={version}")
    stored = lake.read_version(sales.sparkSession, root, "fct_sales", version)
    for key, dim in (("client_key", dim_client), ("service_key", dim_service)):
        lost = stored.select(key).distinct().join(dim, key, "left_anti").limit(1).count()
        twice = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").limit(1).count()
        if lost or twice:
            raise ValueError(f"{key} of the facts does not match its dimension")
    lake.append_commit(sales.sparkSession, root, "fct_sales", version)
    return StarSchema(stored, dim_client, dim_service)
