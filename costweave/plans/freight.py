"""The freight preset: expense lines and the three recipient pools.

A *line* is one expense to spread; a *pool* is the set of goods rows that
receive it. Goods carry their declared value (``ref_goods.amount``) as the
allocation weight; goods without a value take no part.

* direct expenses go to the goods of the transfer they name;
* warehouse expenses go to goods dispatched that month by transfers from
  the warehouses of the expense's department;
* general overhead goes to every goods item on a truck-loading transfer
  leaving the home country (China) for a warehouse outside it that month.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.functions.months import month_start
from costweave.operators.joins import join_small, maybe_broadcast
from costweave.sources.tables import read_table

# Expense type labels stored in the mart, as the ERP names them.
DIRECT = "Прямые расходы"  # direct expenses
WAREHOUSE = "Складские расходы"  # warehouse expenses
GENERAL = "Общие расходы"  # general overhead

# Transfer type of a truck loading, and the country name of the export origin.
TRUCK_LOADING = "Погрузка в машину"
HOME_COUNTRY = "КИТАЙ"

# Goods status of a location row that records a dispatch.
DISPATCHED = 2

#: Register table that feeds each expense type.
REGISTER_OF = {
    DIRECT: "reg_direct_expenses",
    WAREHOUSE: "reg_warehouse_expenses",
    GENERAL: "reg_general_expenses",
}

LINE_KEY = ["type_expense", "registrar_id", "cost_category_id", "goods_doc_id", "date"]
MART_KEY = ["type_expense", "registrar_id", "goods_id", "cost_category_id", "department_id", "date"]

COSTING_TABLES = (
    "reg_direct_expenses",
    "reg_warehouse_expenses",
    "reg_general_expenses",
    "doc_transfers",
    "doc_link_goods_transfers",
    "reg_goods_location",
    "ref_goods",
    "ref_warehouses",
    "ref_departments",
    "ref_countries",
)


@dataclass
class CostingTables:
    """The stored tables the allocation reads."""

    direct: DataFrame
    warehouse: DataFrame
    general: DataFrame
    transfers: DataFrame
    links: DataFrame
    locations: DataFrame
    goods: DataFrame
    warehouses: DataFrame
    departments: DataFrame
    countries: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> CostingTables:
        def t(name: str) -> DataFrame:
            return read_table(spark, root, name)

        return cls.from_frames(
            {name: t(name) for name in COSTING_TABLES}
        )

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> CostingTables:
        return cls(
            direct=frames["reg_direct_expenses"],
            warehouse=frames["reg_warehouse_expenses"],
            general=frames["reg_general_expenses"],
            transfers=frames["doc_transfers"],
            links=frames["doc_link_goods_transfers"],
            locations=frames["reg_goods_location"],
            goods=frames["ref_goods"],
            warehouses=frames["ref_warehouses"],
            departments=frames["ref_departments"],
            countries=frames["ref_countries"],
        )


def _sum_or_null(c: str) -> F.Column:
    """Sum that is null as soon as one summed value is null."""
    return F.when(F.count(F.col(c)) == F.count(F.lit(1)), F.sum(c))


def expense_lines(t: CostingTables) -> DataFrame:
    """All expense lines of the three registers (one row per line).

    Direct lines group by registrar, category, transfer and date, so rows
    that differ only in registrar type merge; warehouse and general lines by
    registrar, category and date with no document. ``amount`` is the signed
    sum, null when any part is null; ``rows`` counts merged register rows;
    ``department_id`` is the expense's own (warehouse lines only).
    """
    money = "decimal(18,4)"
    direct = t.direct.groupBy("registrar_id", "cost_category_id", "goods_doc_id", "date").agg(
        _sum_or_null("amount").cast(money).alias("amount"),
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.lit(None).cast("string").alias("department_id"),
    )
    warehouse = t.warehouse.groupBy("registrar_id", "cost_category_id", "date").agg(
        _sum_or_null("amount").cast(money).alias("amount"),
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.max("department_id").alias("department_id"),
    )
    general = t.general.groupBy("registrar_id", "cost_category_id", "date").agg(
        _sum_or_null("amount").cast(money).alias("amount"),
        F.count(F.lit(1)).cast("int").alias("rows"),
        F.lit(None).cast("string").alias("department_id"),
    )
    cols = ["type_expense", *LINE_KEY[1:], "amount", "rows", "department_id"]
    no_doc = F.lit(None).cast("string").alias("goods_doc_id")
    return (
        direct.withColumn("type_expense", F.lit(DIRECT)).select(*cols)
        .unionByName(warehouse.select("*", no_doc).withColumn("type_expense", F.lit(WAREHOUSE)).select(*cols))
        .unionByName(general.select("*", no_doc).withColumn("type_expense", F.lit(GENERAL)).select(*cols))
        .withColumn("month", month_start(F.col("date")))
    )


def latest_headers(transfers: DataFrame) -> DataFrame:
    """One header per transfer id: the stored row with the latest date, plus ``headers`` = rows per id.

    A partial aggregate (``max_by``) keeps a heavily repeated id cheap.
    """
    cols = [c for c in transfers.columns if c != "id"]
    latest = transfers.groupBy("id").agg(
        F.max_by(F.struct(*cols), F.col("date")).alias("h"),
        F.count(F.lit(1)).cast("int").alias("headers"),
    )
    return latest.select("id", "h.*", "headers")


def _warehouse_departments(t: CostingTables) -> DataFrame:
    """Warehouse -> department map; warehouses are a fixed-size dimension, broadcast after a count."""
    return maybe_broadcast(t.warehouses.select(F.col("id").alias("warehouse_id"), "department_id"))


def direct_pool(t: CostingTables, transfer_ids: DataFrame | None = None) -> DataFrame:
    """Valued goods carried by each transfer: ``transfer_id, goods_id, weight, department_id``.

    The department is the sending warehouse's (null when the warehouse has
    none). Unknown goods, transfers and warehouses drop the row. With
    ``transfer_ids`` (a ``transfer_id`` column) only those transfers' goods
    lists are read, so a one-month refresh joins one month's worth of goods.
    """
    links = t.links.select("transfer_id", "goods_id")
    transfers = t.transfers
    if transfer_ids is not None:
        wanted = transfer_ids.select("transfer_id").distinct()
        links = links.join(wanted, "transfer_id", "left_semi")
        transfers = transfers.join(wanted.withColumnRenamed("transfer_id", "id"), "id", "left_semi")
    headers = latest_headers(transfers).select(
        F.col("id").alias("transfer_id"), F.col("out_warehouse_id").alias("warehouse_id")
    )
    senders = join_small(headers, _warehouse_departments(t), ["warehouse_id"]).drop("warehouse_id")
    valued = t.goods.filter(F.col("amount").isNotNull()).select(
        F.col("id").alias("goods_id"), F.col("amount").alias("weight")
    )
    return links.join(valued, "goods_id").join(senders, "transfer_id")


def warehouse_pool(t: CostingTables, status: int = DISPATCHED) -> DataFrame:
    """Goods dispatched by transfers, by the sending warehouse's department and month.

    One row per location row with the dispatch status whose registrar is a
    transfer, whose sending warehouse belongs to a known department and whose
    goods carry a value: ``department_id, month, registrar_id, date,
    goods_id, registrar_type, weight``. The transfer's own date is not
    checked; repeated goods stay separate rows.
    """
    known = maybe_broadcast(t.departments.select(F.col("id").alias("department_id")))
    senders = maybe_broadcast(_warehouse_departments(t).join(known, ["department_id"], "left_semi"))
    transfer_ids = t.transfers.select(F.col("id").alias("registrar_id")).distinct()
    valued = t.goods.filter(F.col("amount").isNotNull()).select(
        F.col("id").alias("goods_id"), F.col("amount").alias("weight")
    )
    moves = (
        t.locations.filter(F.col("goods_status") == status)
        .select(
            "registrar_id", "date", "goods_id", "registrar_type",
            F.col("sender_warehouse_id").alias("warehouse_id"),
        )
        .join(transfer_ids, "registrar_id", "left_semi")
    )
    return (
        join_small(moves, senders, ["warehouse_id"])
        .join(valued, "goods_id")
        .select(
            "department_id",
            month_start(F.col("date")).alias("month"),
            "registrar_id", "date", "goods_id", "registrar_type", "weight",
        )
    )


def export_loadings(
    t: CostingTables,
    loading: str = TRUCK_LOADING,
    home: str = HOME_COUNTRY,
    spelling: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Truck loadings that leave the home country for a warehouse in a named other one.

    Latest header per id: ``transfer_id, month, department_id`` (the sender's), ``type_transfer, out_country,
    in_country``. Names compare exactly, case and blanks included, after ``spelling`` is applied to stored and wanted
    ones; a null name never matches.
    """
    countries = maybe_broadcast(t.countries.select(F.col("id").alias("country_id"), F.col("name").alias("country")))
    places = t.warehouses.select(F.col("id").alias("warehouse_id"), "country_id", "department_id").join(
        countries, ["country_id"]
    )
    origin = maybe_broadcast(
        places.filter(spelling(F.col("country")) == spelling(F.lit(home))).select(
            F.col("warehouse_id").alias("out_warehouse_id"), "department_id", F.col("country").alias("out_country")
        )
    )
    destination = maybe_broadcast(
        places.filter(spelling(F.col("country")) != spelling(F.lit(home))).select(
            F.col("warehouse_id").alias("in_warehouse_id"), F.col("country").alias("in_country")
        )
    )
    return (
        latest_headers(t.transfers)
        .filter(spelling(F.col("type_transfer")) == spelling(F.lit(loading)))
        .select(F.col("id").alias("transfer_id"), "date", "type_transfer", "out_warehouse_id", "in_warehouse_id")
        .join(origin, "out_warehouse_id")
        .join(destination, "in_warehouse_id")
        .select(
            "transfer_id", month_start(F.col("date")).alias("month"), "department_id",
            "type_transfer", "out_country", "in_country",
        )
    )


def general_pool(t: CostingTables, loading: str = TRUCK_LOADING, home: str = HOME_COUNTRY) -> DataFrame:
    """Valued goods on :func:`export_loadings`: ``month, transfer_id, goods_id, weight, department_id``."""
    loadings = export_loadings(t, loading, home).select("transfer_id", "month", "department_id")
    valued = t.goods.filter(F.col("amount").isNotNull()).select(
        F.col("id").alias("goods_id"), F.col("amount").alias("weight")
    )
    return (
        t.links.select("transfer_id", "goods_id")
        .join(loadings, "transfer_id")
        .join(valued, "goods_id")
        .select("month", "transfer_id", "goods_id", "weight", "department_id")
    )
