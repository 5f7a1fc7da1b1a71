"""Purchase-order reports: SQL-style joins of headers, lines, buyers, firms and items.

Headers and lines are first reduced to their distinct rows (exact repeats are
load artefacts; a re-dated order stays as two headers).  Text keys sort as
text, so ``OR0-10`` precedes ``OR0-2``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyforge.functions.columns import iso_day
from keyforge.operators.joins import cross_product
from keyforge.operators.ranking import top_k
from keyforge.plans.common import save_outputs
from keyforge.session import reliable_checkpoint
from keyforge.sources.tables import read_table


def headers(spark: SparkSession, base: str) -> DataFrame:
    """The distinct order headers."""
    return read_table(spark, base, "purchase_orders").select("orderno", "date", "customerid").distinct()


def lines(spark: SparkSession, base: str) -> DataFrame:
    """The distinct order lines."""
    return read_table(spark, base, "order_lines").select("orderno", "itemno", "itemname", "quantity", "amount").distinct()


def buyers(spark: SparkSession, base: str) -> DataFrame:
    """The buyers table."""
    return read_table(spark, base, "buyers").select("customerid", "customername")


def line_value() -> F.Column:
    """``quantity * amount`` as a double; null when either factor is null."""
    return F.col("quantity").cast("double") * F.col("amount")


# The order-lines report as SQL; the DataFrame version below is the same query.
ORDER_LINES_SQL = """
SELECT o.date, o.customerid, o.orderno, l.itemno, l.itemname, l.quantity, l.amount,
       CAST(l.quantity AS DOUBLE) * l.amount AS line_total
FROM (SELECT DISTINCT orderno, date, customerid FROM purchase_orders) o
JOIN (SELECT DISTINCT orderno, itemno, itemname, quantity, amount FROM order_lines) l
  ON o.orderno = l.orderno
ORDER BY o.date, o.orderno, l.itemno
"""


def order_lines_report(header_rows: DataFrame, line_rows: DataFrame) -> DataFrame:
    """Headers joined with their lines and line totals, sorted by date, order and item."""
    joined = header_rows.join(line_rows, "orderno")
    return joined.select(
        "date", "customerid", "orderno", "itemno", "itemname", "quantity", "amount", line_value().alias("line_total")
    ).orderBy("date", "orderno", "itemno")


def order_join_report(spark: SparkSession, base: str) -> DataFrame:
    """The whole order SQL job; returns headers joined with their lines and line totals.

    The distinct headers are materialised once and shared by the side outputs
    (the three buyer/order outer joins and the firm-item product), which are
    written as tables.
    """
    header_rows = reliable_checkpoint(headers(spark, base))
    buyer_rows = buyers(spark, base)
    save_outputs(
        spark,
        "order_report",
        {
            "buyers_left_orders": buyers_with_orders(buyer_rows, header_rows, "left"),
            "orders_left_buyers": _by_name(
                header_rows.join(buyer_rows, "customerid", "left").select("customername", "customerid", "orderno", "date")
            ),
            "orders_right_buyers": buyers_with_orders(buyer_rows, header_rows, "right"),
            "firm_item_cross": firm_items(spark, base),
        },
    )
    return order_lines_report(header_rows, lines(spark, base))


def buyers_with_orders(buyer_rows: DataFrame, header_rows: DataFrame, how: str) -> DataFrame:
    """Buyers with their orders, all buyers kept; ``how`` writes it as a left join of buyers or a right join of orders."""
    b = buyer_rows.alias("b")
    h = header_rows.alias("h")
    condition = F.col("b.customerid") == F.col("h.customerid")
    joined = b.join(h, condition, "left") if how == "left" else h.join(b, condition, "right")
    return _by_name(joined.select("b.customername", F.col("h.customerid"), "h.orderno", "h.date"))


def _by_name(df: DataFrame) -> DataFrame:
    # The further columns spread buyers without a name over many sort ranges.
    return df.orderBy(F.col("customername").asc_nulls_first(), "customerid", "orderno")


def buyers_left_orders(spark: SparkSession, base: str) -> DataFrame:
    """Every buyer with each of its orders; the order-side ``customerid`` is null for buyers without orders."""
    return buyers_with_orders(buyers(spark, base), headers(spark, base), "left")


def orders_left_buyers(spark: SparkSession, base: str) -> DataFrame:
    """Every order header with its buyer's name (null for unknown buyers)."""
    joined = headers(spark, base).join(buyers(spark, base), "customerid", "left")
    return _by_name(joined.select("customername", "customerid", "orderno", "date"))


def orders_right_buyers(spark: SparkSession, base: str) -> DataFrame:
    """The buyers-with-orders report written as a right outer join."""
    return buyers_with_orders(buyers(spark, base), headers(spark, base), "right")


def firm_items(spark: SparkSession, base: str) -> DataFrame:
    """Every company paired with every catalog item, sorted by company then item."""
    firms = read_table(spark, base, "firms").select("companyid", "companyname", "city")
    catalog = read_table(spark, base, "catalog").select("itemno", "itemname", "itemunit")
    return cross_product(firms, catalog).orderBy("companyid", "itemno")


def firm_item_cross(spark: SparkSession, base: str) -> DataFrame:
    """Every company paired with every catalog item, sorted by company then item."""
    return firm_items(spark, base)


def order_cohorts(order_rows: DataFrame) -> DataFrame:
    """Per month of customers' first orders: how many of them ordered in each month since.

    Orders are reduced to the months in which a customer ordered before anything
    else, so a customer with very many orders is a handful of rows.  Dates that
    are no existing day are left out.
    """
    day = iso_day("date")
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    active = order_rows.where(day.isNotNull()).select("customerid", month).distinct()
    since = active.withColumn("first", F.min("month").over(Window.partitionBy("customerid")))
    counted = since.groupBy("first", (F.col("month") - F.col("first")).alias("months_after")).agg(F.count(F.lit(1)).alias("n_active"))
    # At most one row per pair of months.
    size = F.max(F.when(F.col("months_after") == 0, F.col("n_active"))).over(Window.partitionBy("first"))
    first = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return counted.select(
        first.alias("cohort_month"), "months_after", size.alias("n_customers"), "n_active", (F.col("n_active") / size).alias("share")
    )


def buyer_order_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Customer retention by month of the first order."""
    return order_cohorts(read_table(spark, base, "purchase_orders"))


def order_quantity_total(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct lines and their total quantity as a double."""
    return lines(spark, base).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("double").alias("total_quantity")
    )


def top_customers_by_value(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The customers whose orders hold the highest total line value.

    Line values are summed per order first, so the join to order ownership
    carries one row per order rather than one per line.
    """
    per_order = lines(spark, base).groupBy("orderno").agg(F.sum(line_value()).alias("v"))
    owners = read_table(spark, base, "purchase_orders").select("orderno", "customerid").distinct()
    per_customer = owners.join(per_order, "orderno", "left").groupBy("customerid").agg(F.sum("v").alias("value"))
    best = top_k(per_customer, [F.col("value").desc_nulls_last(), F.col("customerid").asc()], k)
    # The k winners (at most k rows) are broadcast to look up their names.
    named = buyers(spark, base).join(F.broadcast(best), "customerid", "right")
    return named.select("rank", "customerid", "customername", "value").orderBy("rank")


def top_items_by_value(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The items with the highest total ordered value; names come from the catalog."""
    per_item = lines(spark, base).groupBy("itemno").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(line_value()).alias("value")
    )
    best = top_k(per_item, [F.col("value").desc_nulls_last(), F.col("itemno").asc()], k)
    catalog = read_table(spark, base, "catalog").select("itemno", "itemname")
    named = catalog.join(F.broadcast(best), "itemno", "right")
    return named.select("rank", "itemno", "itemname", "n_lines", "value").orderBy("rank")


def nullable_read(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct line's quantity with an explicit presence flag and a zero default."""
    return lines(spark, base).select(
        "orderno",
        "itemno",
        "quantity",
        F.col("quantity").isNotNull().alias("has_quantity"),
        F.coalesce(F.col("quantity"), F.lit(0)).alias("quantity_or_zero"),
    )


def widen_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct line's int quantity also read as a long and as a 38-digit decimal."""
    return lines(spark, base).select(
        "orderno",
        "itemno",
        "quantity",
        F.col("quantity").cast("bigint").alias("quantity_long"),
        F.col("quantity").cast("decimal(38,0)").alias("quantity_big"),
    )


# -- equivalent SQL (DuckDB, input tables as views) ------------------------------

_HEADERS = "(SELECT DISTINCT orderno, date, customerid FROM purchase_orders)"
_LINES = "(SELECT DISTINCT orderno, itemno, itemname, quantity, amount FROM order_lines)"

BUYERS_LEFT_ORDERS_SQL = f"""SELECT b.customername, h.customerid, h.orderno, h.date
FROM buyers b LEFT JOIN {_HEADERS} h ON b.customerid = h.customerid ORDER BY b.customername NULLS FIRST"""

ORDERS_LEFT_BUYERS_SQL = f"""SELECT b.customername, h.customerid, h.orderno, h.date
FROM {_HEADERS} h LEFT JOIN buyers b ON h.customerid = b.customerid ORDER BY b.customername NULLS FIRST"""

ORDERS_RIGHT_BUYERS_SQL = f"""SELECT b.customername, h.customerid, h.orderno, h.date
FROM {_HEADERS} h RIGHT JOIN buyers b ON h.customerid = b.customerid ORDER BY b.customername NULLS FIRST"""

FIRM_ITEM_CROSS_SQL = """SELECT f.companyid, f.companyname, f.city, c.itemno, c.itemname, c.itemunit
FROM firms f CROSS JOIN catalog c ORDER BY f.companyid, c.itemno"""

ORDER_QUANTITY_TOTAL_SQL = f"""SELECT count(*) AS n_lines, CAST(sum(quantity) AS DOUBLE) AS total_quantity FROM {_LINES}"""

TOP_CUSTOMERS_SQL = f"""WITH per_order AS (
    SELECT orderno, sum(CAST(quantity AS DOUBLE) * amount) AS v FROM {_LINES} GROUP BY orderno),
per_customer AS (
    SELECT o.customerid, sum(p.v) AS value
    FROM (SELECT DISTINCT orderno, customerid FROM purchase_orders) o LEFT JOIN per_order p ON o.orderno = p.orderno
    GROUP BY o.customerid),
best AS (
    SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, customerid) AS INTEGER) AS rank, customerid, value
    FROM per_customer ORDER BY value DESC NULLS LAST, customerid LIMIT 10)
SELECT best.rank, best.customerid, b.customername, best.value
FROM best LEFT JOIN buyers b ON best.customerid = b.customerid ORDER BY best.rank"""

TOP_ITEMS_SQL = f"""WITH per_item AS (
    SELECT itemno, count(*) AS n_lines, sum(CAST(quantity AS DOUBLE) * amount) AS value FROM {_LINES} GROUP BY itemno),
best AS (
    SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, itemno) AS INTEGER) AS rank, itemno, n_lines, value
    FROM per_item ORDER BY value DESC NULLS LAST, itemno LIMIT 10)
SELECT best.rank, best.itemno, c.itemname, best.n_lines, best.value
FROM best LEFT JOIN catalog c ON best.itemno = c.itemno ORDER BY best.rank"""

NULLABLE_READ_SQL = f"""SELECT orderno, itemno, quantity, quantity IS NOT NULL AS has_quantity,
       coalesce(quantity, 0) AS quantity_or_zero FROM {_LINES}"""

WIDEN_NUMBERS_SQL = f"""SELECT orderno, itemno, quantity, CAST(quantity AS BIGINT) AS quantity_long,
       CAST(quantity AS DECIMAL(38, 0)) AS quantity_big FROM {_LINES}"""

ORDER_COHORTS_SQL = """WITH dated AS (
    SELECT customerid, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END AS day
    FROM purchase_orders),
active AS (SELECT DISTINCT customerid, date_trunc('month', day) AS month FROM dated WHERE day IS NOT NULL),
firsts AS (SELECT customerid, min(month) AS first FROM active GROUP BY customerid),
sizes AS (SELECT first, count(*) AS n_customers FROM firsts GROUP BY first)
SELECT strftime(f.first, '%Y-%m') AS cohort_month, CAST(date_diff('month', f.first, a.month) AS INTEGER) AS months_after,
       any_value(s.n_customers) AS n_customers, count(*) AS n_active, count(*) / any_value(s.n_customers) AS share
FROM active a JOIN firsts f USING (customerid) JOIN sizes s ON s.first = f.first GROUP BY f.first, a.month"""
