"""Store sales analyses over ``tbvendas``, ``tbvendedor`` and ``tbdependente``.

A sale is *completed* when its status is exactly ``Concluído``.  Money is
summed as exact decimals (``qtd × vrunt``), and every ranking has a full
tie-break so the answer does not depend on partitioning.  All grouping is a
plain ``groupBy``: Spark aggregates map-side first, so the house-account
seller that holds a large share of the sales is reduced before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.numbers import exact_mean
from lakeshore.operators.rank import number_rows, top_k
from lakeshore.session import work_path
from lakeshore.sources.sinks import sink_csv_report
from lakeshore.sources.tables import read_table

COMPLETED = "Concluído"


def completed(sales: DataFrame) -> DataFrame:
    return sales.filter(F.col("status") == F.lit(COMPLETED))


def sale_value() -> F.Column:
    return F.col("qtd") * F.col("vrunt")


def top_seller_completed(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """The seller with the most completed sales; ties to the smallest ``cdvdd``."""
    counts = completed(sales).groupBy("cdvdd").agg(F.count(F.lit(1)).alias("n"))
    known = counts.join(sellers.select("cdvdd", "nmvdd"), "cdvdd")
    return top_k(known, [F.desc("n"), F.asc("cdvdd")], 1, None).select("cdvdd", "nmvdd")


def seller_totals(sales: DataFrame) -> DataFrame:
    return completed(sales).groupBy("cdvdd").agg(F.sum(sale_value()).alias("venda_total"))


def seller_commission(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Completed total and commission per seller, numbered by commission descending."""
    totals = seller_totals(sales).join(
        sellers.select("cdvdd", F.col("nmvdd").alias("vendedor"), "perccomissao"), "cdvdd")
    comm = F.round(F.col("venda_total") * F.col("perccomissao") / F.lit(100), 2)
    rows = totals.select(
        "cdvdd", "vendedor",
        F.col("venda_total").cast("decimal(38,2)").alias("venda_total"),
        comm.cast("decimal(38,2)").alias("comissao"))
    ranked = number_rows(rows, [F.desc("comissao"), F.asc("cdvdd")])
    return ranked.select("posicao", "cdvdd", "vendedor", "venda_total", "comissao")


def best_product_in_period(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Product with the largest completed quantity between two dates, both included."""
    window = completed(sales).filter(F.col("dtven").between(F.lit(start), F.lit(end)))
    sums = window.groupBy("cdpro", "nmpro").agg(F.sum("qtd").alias("q"))
    return top_k(sums, [F.desc("q"), F.asc("cdpro"), F.asc("nmpro")], 1, None).select("cdpro", "nmpro")


def top_customer_spend(sales: DataFrame) -> DataFrame:
    spend = completed(sales).groupBy("cdcli", "nmcli").agg(
        F.sum(sale_value()).cast("decimal(38,2)").alias("gasto"))
    return top_k(spend, [F.desc("gasto"), F.asc("cdcli"), F.asc("nmcli")], 1, None)


def least_sold_by_channel(sales: DataFrame, channels=("Ecommerce", "Matriz"), k: int = 10) -> DataFrame:
    chosen = completed(sales).filter(F.col("nmcanalvendas").isin(*channels))
    sums = chosen.groupBy("cdpro", "nmpro", "nmcanalvendas").agg(
        F.sum("qtd").cast("long").alias("quantidade_vendas"))
    ranked = top_k(sums, [F.asc("quantidade_vendas"), F.asc("cdpro"), F.asc("nmcanalvendas"),
                          F.asc("nmpro")], k)
    return ranked.select("posicao", "cdpro", "nmcanalvendas", "nmpro", "quantidade_vendas")


def avg_spend_by_state(sales: DataFrame) -> DataFrame:
    """Exact mean completed sale value per state, rounded half away from zero to cents."""
    agg = completed(sales).groupBy("estado").agg(
        F.sum(sale_value()).alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select("estado", exact_mean(F.col("s"), F.col("n"), 2, 2).alias("gastomedio"))


def avg_qty_by_state_product(sales: DataFrame) -> DataFrame:
    agg = completed(sales).groupBy("estado", "nmpro").agg(
        F.sum("qtd").alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select("estado", "nmpro",
                      exact_mean(F.col("s"), F.col("n"), 0, 4).cast("double").alias("quantidade_media"))


def deleted_sale_ids(sales: DataFrame) -> DataFrame:
    """Ids of soft-deleted sales, whatever their status."""
    return sales.filter(F.col("deletado") == 1).select("cdven")


def dependants_of_lowest_seller(sales: DataFrame, dependants: DataFrame) -> DataFrame:
    """Dependants of the seller with the lowest positive completed total."""
    totals = seller_totals(sales).filter(F.col("venda_total") > 0)
    lowest = top_k(totals, [F.asc("venda_total"), F.asc("cdvdd")], 1, None)
    # ``lowest`` holds at most one row.
    return dependants.join(F.broadcast(lowest), "cdvdd").select(
        "cddep", "nmdep", "dtnasc", F.col("venda_total").cast("decimal(38,2)").alias("venda_total"))


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    """Completed revenue per calendar month with a running total."""
    monthly = completed(sales).groupBy(F.trunc("dtven", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("n_vendas"),
        F.sum(sale_value()).cast("decimal(38,2)").alias("receita"))
    return with_running_total(monthly, "mes", "receita", "receita_acumulada")


def with_running_total(monthly: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Running sum over already-aggregated rows (one per month, so the window is small)."""
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn(name, F.sum(value).over(w).cast("decimal(38,2)"))


# Jobs over a folder of tables ------------------------------------------------------------


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tbvendas")


def top_seller_completed_job(spark: SparkSession, root: str) -> DataFrame:
    return top_seller_completed(_sales(spark, root), read_table(spark, root, "tbvendedor"))


def seller_commission_job(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Commission table; also written as one ';'-separated CSV report in rank order."""
    result = seller_commission(_sales(spark, root), read_table(spark, root, "tbvendedor"))
    sink_csv_report(result, report_path or work_path(spark, "seller_commission"), sep=";",
                    order=["posicao"])
    return result


def best_product_in_period_job(spark: SparkSession, root: str) -> DataFrame:
    return best_product_in_period(_sales(spark, root), dt.date(2014, 2, 3), dt.date(2018, 2, 2))


def top_customer_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return top_customer_spend(_sales(spark, root))


def least_sold_by_channel_job(spark: SparkSession, root: str) -> DataFrame:
    return least_sold_by_channel(_sales(spark, root))


def avg_spend_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_spend_by_state(_sales(spark, root))


def avg_qty_by_state_product_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_qty_by_state_product(_sales(spark, root))


def deleted_sale_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return deleted_sale_ids(_sales(spark, root))


def dependants_of_lowest_seller_job(spark: SparkSession, root: str) -> DataFrame:
    return dependants_of_lowest_seller(_sales(spark, root), read_table(spark, root, "tbdependente"))


def monthly_sales_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales_trend(_sales(spark, root))


# Reference SQL (DuckDB dialect) stating each answer over the raw tables ---------------

COMPLETED_SALES_SQL = "SELECT * FROM tbvendas WHERE status = 'Concluído'"

TOP_SELLER_COMPLETED_SQL = f"""
SELECT s.cdvdd, s.nmvdd FROM ({COMPLETED_SALES_SQL}) v JOIN tbvendedor s USING (cdvdd)
GROUP BY s.cdvdd, s.nmvdd ORDER BY count(*) DESC, s.cdvdd LIMIT 1
"""

SELLER_COMMISSION_SQL = f"""
WITH t AS (SELECT cdvdd, sum(qtd * vrunt) AS total FROM ({COMPLETED_SALES_SQL}) GROUP BY cdvdd),
     c AS (SELECT t.cdvdd, s.nmvdd AS vendedor, t.total::DECIMAL(38,2) AS venda_total,
                  (round(t.total * s.perccomissao, 0) / 100)::DECIMAL(38,2) AS comissao
           FROM t JOIN tbvendedor s USING (cdvdd))
SELECT row_number() OVER (ORDER BY comissao DESC, cdvdd)::INT AS posicao, * FROM c
"""

BEST_PRODUCT_IN_PERIOD_SQL = f"""
SELECT cdpro, nmpro FROM ({COMPLETED_SALES_SQL})
WHERE dtven BETWEEN DATE '2014-02-03' AND DATE '2018-02-02'
GROUP BY cdpro, nmpro ORDER BY sum(qtd) DESC, cdpro, nmpro LIMIT 1
"""

TOP_CUSTOMER_SPEND_SQL = f"""
SELECT cdcli, nmcli, sum(qtd * vrunt)::DECIMAL(38,2) AS gasto FROM ({COMPLETED_SALES_SQL})
GROUP BY cdcli, nmcli ORDER BY gasto DESC, cdcli, nmcli LIMIT 1
"""

LEAST_SOLD_BY_CHANNEL_SQL = f"""
SELECT row_number() OVER (ORDER BY q, cdpro, nmcanalvendas, nmpro)::INT AS posicao, cdpro, nmcanalvendas,
       nmpro, q::BIGINT AS quantidade_vendas
FROM (SELECT cdpro, nmpro, nmcanalvendas, sum(qtd) AS q FROM ({COMPLETED_SALES_SQL})
      WHERE nmcanalvendas IN ('Ecommerce', 'Matriz') GROUP BY ALL)
ORDER BY q, cdpro, nmcanalvendas, nmpro LIMIT 10
"""

AVG_SPEND_BY_STATE_SQL = f"""
SELECT estado,
       (((2 * (sum(qtd * vrunt) * 100)::HUGEINT + count(*)) // (2 * count(*))) / 100)::DECIMAL(38,2)
           AS gastomedio
FROM ({COMPLETED_SALES_SQL}) GROUP BY estado
"""

AVG_QTY_BY_STATE_PRODUCT_SQL = f"""
SELECT estado, nmpro,
       (((2 * sum(qtd)::HUGEINT * 10000 + count(*)) // (2 * count(*))) / 10000)::DOUBLE AS quantidade_media
FROM ({COMPLETED_SALES_SQL}) GROUP BY estado, nmpro
"""

DELETED_SALE_IDS_SQL = "SELECT cdven FROM tbvendas WHERE deletado = 1"

DEPENDANTS_OF_LOWEST_SELLER_SQL = f"""
WITH t AS (SELECT cdvdd, sum(qtd * vrunt) AS venda_total FROM ({COMPLETED_SALES_SQL}) GROUP BY cdvdd),
     m AS (SELECT * FROM t WHERE venda_total > 0 ORDER BY venda_total, cdvdd LIMIT 1)
SELECT d.cddep, d.nmdep, d.dtnasc, m.venda_total::DECIMAL(38,2) AS venda_total
FROM tbdependente d JOIN m USING (cdvdd)
"""

MONTHLY_SALES_TREND_SQL = f"""
SELECT mes, n_vendas, receita, (sum(receita) OVER (ORDER BY mes))::DECIMAL(38,2) AS receita_acumulada
FROM (SELECT date_trunc('month', dtven)::DATE AS mes, count(*) AS n_vendas,
             sum(qtd * vrunt)::DECIMAL(38,2) AS receita
      FROM ({COMPLETED_SALES_SQL}) GROUP BY 1)
"""
