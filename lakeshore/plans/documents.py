"""Text and small numeric jobs over ``documents``, ``pages``, ``events``,
``orders``, ``lineitem`` and ``part``.

Word counts explode tokens with built-in expressions and count them with a
partial aggregate, so a very common word is pre-counted in every task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import is_word, word_pieces
from lakeshore.operators.rank import number_rows, top_k
from lakeshore.sources.tables import read_table


def word_count(texts: DataFrame, column: str = "text") -> DataFrame:
    """Frequency of every word token over all texts (null text gives nothing)."""
    pieces = texts.select(F.explode(word_pieces(F.col(column))).alias("palavra"))
    return pieces.filter(is_word(F.col("palavra"))).groupBy("palavra").agg(
        F.count(F.lit(1)).alias("frequencia"))


def fingerprint_table(df: DataFrame, key: str, column: str) -> DataFrame:
    """SHA-1 hex digest of the UTF-8 bytes of ``column`` for every row."""
    return df.select(key, F.sha1(F.col(column).cast("binary")).alias("sha1"))


def top_k_sum(values: DataFrame, column: str, k: int = 5) -> DataFrame:
    """The ``k`` largest even values (repeats kept) with their sum on every row."""
    even = values.filter(F.col(column).isNotNull() & (F.pmod(F.col(column), F.lit(2)) == 0))
    top = top_k(even.select(column), [F.desc(column)], k)
    # ``top`` has at most k rows.
    total = top.agg(F.sum(column).cast("long").alias("soma"))
    return top.crossJoin(F.broadcast(total)).select("posicao", column, "soma")


def signed_balance(ledger: DataFrame, by: str, amount: str, kind: str, credit: str) -> DataFrame:
    """Per ``by``: credit-kind amounts add, every other kind (null included) subtracts."""
    rows = ledger.filter(F.col(amount).isNotNull())
    signed = F.when(F.col(kind) == F.lit(credit), F.col(amount)).otherwise(-F.col(amount))
    return rows.groupBy(by).agg(F.sum(signed).alias("saldo"))


def best_n_mean(df: DataFrame, key: str, value: str, n: int = 3) -> DataFrame:
    """Per key: the ``n`` largest values (repeats kept) and their sum divided by ``n``.

    A window limited to ``n`` rows per key (Spark applies the limit before
    the shuffle as well), so a key with very many rows never builds a list
    longer than ``n``.
    """
    from lakeshore.operators.rank import top_k_per_group
    present = df.filter(F.col(value).isNotNull()).select(key, value)
    best = top_k_per_group(present, [key], [F.desc(value)], n, "__r")
    grouped = best.groupBy(key).agg(F.sort_array(F.collect_list(value), asc=False).alias("melhores"))
    total = F.aggregate("melhores", F.lit(0).cast("decimal(38,6)"),
                        lambda acc, x: acc + x.cast("decimal(38,6)"))
    return grouped.select(key, "melhores", F.round(total / F.lit(n), 2).cast("double").alias("media"))


def summary_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """Min, max, mean and exact median (mean of the middle two for even counts)."""
    present = df.filter(F.col(value).isNotNull()).select(by, value)
    basic = present.groupBy(by).agg(
        F.min(value).alias("minimo"), F.max(value).alias("maximo"),
        F.avg(value).alias("media"))
    medians = exact_median(present, by, value, "mediana").withColumnRenamed(by, "__g")
    return basic.join(medians, basic[by].eqNullSafe(medians["__g"])).select(
        by, "minimo", "maximo", "media", "mediana")


def exact_median(df: DataFrame, by: str, value: str, name: str) -> DataFrame:
    """Exact median per group without gathering a group's values in one task.

    Rows are numbered globally in (group, value) order; each group's first
    position and size come from a partial aggregate; only the one or two
    middle rows of every group are kept and averaged.
    """
    numbered = number_rows(df.select(by, value), [F.asc_nulls_first(by), F.asc(value)], "__pos", kind="long")
    bounds = numbered.groupBy(F.col(by).alias("__g")).agg(
        F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n"))
    lo = F.col("__first") + F.floor((F.col("__n") - 1) / 2)
    hi = F.col("__first") + F.floor(F.col("__n") / 2)
    middle = numbered.join(bounds, numbered[by].eqNullSafe(bounds["__g"])).filter(
        (F.col("__pos") == lo) | (F.col("__pos") == hi)).select(by, value)
    return middle.groupBy(by).agg(F.avg(value).alias(name))


def filter_above_mean(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` is strictly above the mean of non-null values."""
    mean = df.agg(F.avg(value).alias("__m"))
    # A one-row aggregate.
    return df.crossJoin(F.broadcast(mean)).filter(F.col(value) > F.col("__m")).drop("__m")


# Jobs over a folder of tables ------------------------------------------------------------


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    return word_count(read_table(spark, root, "documents"), "text")


def page_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    return word_count(read_table(spark, root, "pages"), "html")


def fingerprint_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint_table(read_table(spark, root, "documents"), "doc_id", "text")


def top_even_sum_job(spark: SparkSession, root: str) -> DataFrame:
    return top_k_sum(read_table(spark, root, "documents"), "n_chars", 5)


def ledger_balance_job(spark: SparkSession, root: str, credit: str = "purchase") -> DataFrame:
    return signed_balance(read_table(spark, root, "events"), "user_id", "value", "event_type", credit)


def best_three_mean_job(spark: SparkSession, root: str) -> DataFrame:
    return best_n_mean(read_table(spark, root, "lineitem"), "l_orderkey", "l_quantity", 3)


def order_value_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return summary_stats(read_table(spark, root, "orders"), "o_orderstatus", "o_totalprice")


def above_mean_parts_job(spark: SparkSession, root: str) -> DataFrame:
    parts = read_table(spark, root, "part").select("p_partkey", "p_name", "p_retailprice")
    above = filter_above_mean(parts, "p_retailprice")
    ranked = number_rows(above, [F.asc("p_retailprice"), F.asc("p_partkey")])
    return ranked.select("posicao", "p_partkey", "p_name", "p_retailprice")


# Reference SQL (DuckDB dialect) stating each answer over the raw tables ---------------


def _word_count_sql(table: str, column: str) -> str:
    cleaned = (f"lower(regexp_replace(regexp_replace(regexp_replace({column}, '<[^>\\n]*>', '', 'g'), "
               f"'\\[([^\\]\\n]*)\\]\\([^)\\n]*\\)', '\\1', 'g'), "
               f"'[^a-zA-Z0-9\\x{{00C0}}-\\x{{00FA}}\\s]', '', 'g'))")
    return f"""
SELECT palavra, count(*) AS frequencia
FROM (SELECT unnest(regexp_split_to_array({cleaned}, '[ \\n]')) AS palavra FROM {table}
      WHERE {column} IS NOT NULL)
WHERE palavra <> '' AND NOT regexp_full_match(palavra, '[0-9]+')
GROUP BY palavra
"""


WORD_COUNT_SQL = _word_count_sql("documents", "text")

PAGE_WORD_COUNT_SQL = _word_count_sql("pages", "html")

FINGERPRINT_DOCUMENTS_SQL = "SELECT doc_id, sha1(text) AS sha1 FROM documents"

TOP_EVEN_SUM_SQL = """
SELECT row_number() OVER (ORDER BY n_chars DESC)::INT AS posicao, n_chars,
       (sum(n_chars) OVER ())::BIGINT AS soma
FROM (SELECT n_chars FROM documents WHERE n_chars % 2 = 0 ORDER BY n_chars DESC LIMIT 5)
"""

LEDGER_BALANCE_SQL = """
SELECT user_id, sum(CASE WHEN event_type = 'purchase' THEN value ELSE -value END) AS saldo
FROM events WHERE value IS NOT NULL GROUP BY user_id
"""

BEST_THREE_MEAN_SQL = """
SELECT l_orderkey, melhores, round(list_sum(melhores) / 3, 2) AS media
FROM (SELECT l_orderkey, list(l_quantity ORDER BY l_quantity DESC)[1:3] AS melhores
      FROM lineitem WHERE l_quantity IS NOT NULL GROUP BY l_orderkey)
"""

ORDER_VALUE_SUMMARY_SQL = """
SELECT o_orderstatus, min(o_totalprice) AS minimo, max(o_totalprice) AS maximo,
       avg(o_totalprice) AS media, median(o_totalprice) AS mediana
FROM orders WHERE o_totalprice IS NOT NULL GROUP BY o_orderstatus
"""

ABOVE_MEAN_PARTS_SQL = """
SELECT row_number() OVER (ORDER BY p_retailprice, p_partkey)::INT AS posicao, p_partkey, p_name,
       p_retailprice
FROM part WHERE p_retailprice > (SELECT avg(p_retailprice) FROM part)
"""
