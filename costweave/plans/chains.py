"""Base-document chains of transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.operators.chains import follow_chains
from costweave.plans.freight import latest_headers
from costweave.sources.tables import read_table


def base_chains_of(transfers: DataFrame) -> DataFrame:
    """Per transfer (latest header): the root of its chain of base documents, the depth and whether it loops."""
    nodes = latest_headers(transfers).select("id", F.col("document_id").alias("parent"))
    return follow_chains(nodes)


def transfer_base_chain(spark: SparkSession, root: str) -> DataFrame:
    return base_chains_of(read_table(spark, root, "doc_transfers"))
