"""The car-rental star: normalize the flat rental log, audit it, publish the star.

The flat log repeats every customer, car and seller attribute on each rental.
Normalizing takes each entity's attributes from its earliest rental (smallest
``idLocacao``) with a ``min_by`` aggregate, which is combined map-side, so the
corporate customer holding a large share of the rentals is reduced in every
task before the shuffle.  Exact repeats of a rental collapse by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import as_timestamp_ntz, parse_flexible_date, week_monday_first
from lakeshore.operators.quality import count_violations
from lakeshore.operators.rank import dense_keys, keep_least
from lakeshore.plans.sales import with_running_total
from lakeshore.session import work_path
from lakeshore.sources.sinks import sink_parquet
from lakeshore.sources.tables import read_table

SEX_LABELS = {0: "Masculino", 1: "Feminino"}
SEX_UNKNOWN = "Não Informado"

CUSTOMER_COLS = ["nomeCliente", "cidadeCliente", "estadoCliente", "paisCliente"]
CAR_COLS = ["chassiCarro", "marcaCarro", "modeloCarro", "anoCarro"]
SELLER_COLS = ["nomeVendedor", "sexoVendedor", "estadoVendedor"]


def one_row_per_rental(log: DataFrame) -> DataFrame:
    """Rows sharing an ``idLocacao`` are copies; keep one."""
    return log.dropDuplicates(["idLocacao"])


def repair_rental_dates(log: DataFrame) -> DataFrame:
    rentals = one_row_per_rental(log)
    return rentals.select(
        "idLocacao",
        parse_flexible_date(F.col("dataLocacao")).alias("data_locacao"),
        parse_flexible_date(F.col("dataEntrega")).alias("data_entrega"))


def rental_records(log: DataFrame) -> DataFrame:
    """Every rental with repaired dates, times of day, mileage, daily terms and its keys."""
    return one_row_per_rental(log).select(
        "idLocacao", parse_flexible_date(F.col("dataLocacao")).alias("dataLocacao"), "horaLocacao",
        parse_flexible_date(F.col("dataEntrega")).alias("dataEntrega"), "horaEntrega", "kmCarro", "qtdDiaria",
        "vlrDiaria", "idCliente", "idCarro", "idVendedor")


def rental_double_bookings(log: DataFrame) -> DataFrame:
    """Pairs of rentals of one car whose periods overlap, with the stretch they share.

    Of two overlapping rentals one starts while the other runs, so each start is
    looked up among the days that the car's other rentals cover.  That finds each
    pair once, and a car with very many rentals is compared day by day only.
    """
    def moment(side: str) -> F.Column:
        return F.try_to_timestamp(F.concat_ws(" ", f"data{side}", f"hora{side}"), F.lit("yyyy-MM-dd H:mm"))

    periods = rental_records(log).select("idCarro", "idLocacao", moment("Locacao").alias("inicio"),
                                         moment("Entrega").alias("fim")).filter(F.col("inicio") < F.col("fim"))
    starts = periods.withColumn("dia", F.to_date("inicio"))
    running = periods.select(
        "idCarro", F.col("idLocacao").alias("outra"), F.col("inicio").alias("desde"), F.col("fim").alias("ate"),
        F.explode(F.sequence(F.to_date("inicio"), F.to_date("fim"))).alias("dia"))
    pairs = starts.join(running, ["idCarro", "dia"]).filter(
        (F.struct("desde", "outra") < F.struct("inicio", "idLocacao")) & (F.col("inicio") < F.col("ate")))
    end = F.least("fim", "ate")
    return pairs.select(
        "idCarro", F.least("idLocacao", "outra").alias("idLocacao_a"), F.greatest("idLocacao", "outra").alias("idLocacao_b"),
        "inicio", end.alias("fim"), F.timestamp_diff("MINUTE", F.col("inicio"), end).alias("minutos"))


def _trimmed_fuel() -> F.Column:
    fuel = F.trim(F.col("tipoCombustivel"))
    return F.when(F.length(fuel) > 0, fuel)


def rental_dim_fuel(log: DataFrame) -> DataFrame:
    """Distinct trimmed fuel names (blank excluded) numbered 1..n by name."""
    fuels = log.select(_trimmed_fuel().alias("tipoCombustivel")).filter(
        F.col("tipoCombustivel").isNotNull()).distinct()
    keyed = dense_keys(fuels, [F.asc("tipoCombustivel")], "idCombustivel")
    return keyed.select("idCombustivel", "tipoCombustivel")


def _earliest(log: DataFrame, key: str, cols: list[str]) -> DataFrame:
    return keep_least(log.select(key, "idLocacao", *cols), [key], [F.col("idLocacao")]).select(key, *cols)


def rental_dim_customer(log: DataFrame) -> DataFrame:
    return _earliest(log, "idCliente", CUSTOMER_COLS)


def sellers(log: DataFrame) -> DataFrame:
    return _earliest(log, "idVendedor", SELLER_COLS)


def rental_dim_seller(log: DataFrame) -> DataFrame:
    sex = F.col("sexoVendedor")
    label = F.when(sex == 0, F.lit(SEX_LABELS[0])).when(sex == 1, F.lit(SEX_LABELS[1])).otherwise(
        F.lit(SEX_UNKNOWN))
    return sellers(log).select("idVendedor", "nomeVendedor", label.alias("sexo"), "estadoVendedor")


def cars(log: DataFrame, fuels: DataFrame) -> DataFrame:
    """Normalized cars: attributes of the earliest rental, fuel as a lookup id."""
    earliest = _earliest(log.withColumn("combustivel", _trimmed_fuel()), "idCarro",
                         CAR_COLS + ["combustivel"])
    joined = earliest.join(fuels.withColumnRenamed("tipoCombustivel", "combustivel"),
                           "combustivel", "left")
    return joined.select("idCarro", *CAR_COLS, "idCombustivel")


def rental_dim_car(log: DataFrame, fuels: DataFrame | None = None) -> DataFrame:
    fuels = fuels if fuels is not None else rental_dim_fuel(log)
    return cars(log, fuels).join(fuels, "idCombustivel", "left").select(
        "idCarro", *CAR_COLS, "tipoCombustivel")


def rental_dim_time(log: DataFrame) -> DataFrame:
    dates = repair_rental_dates(log)
    days = dates.select(F.explode(F.array("data_locacao", "data_entrega")).alias("d")).filter(
        F.col("d").isNotNull()).distinct()
    return days.select(
        as_timestamp_ntz(F.col("d")).alias("dataHora"),
        F.year("d").alias("ano"), F.month("d").alias("mes"), F.dayofmonth("d").alias("dia"),
        F.lit(0).alias("hora"), week_monday_first(F.col("d")).alias("semana_do_ano"),
        F.quarter("d").alias("trimestre"))


def rental_fact(log: DataFrame) -> DataFrame:
    rentals = one_row_per_rental(log)
    pick = parse_flexible_date(F.col("dataLocacao"))
    ret = parse_flexible_date(F.col("dataEntrega"))
    return rentals.select(
        "idLocacao", "idCliente", "idCarro", "idVendedor",
        pick.alias("dataLocacao"), ret.alias("dataEntrega"), "qtdDiaria", "vlrDiaria",
        (F.col("qtdDiaria") * F.col("vlrDiaria")).alias("faturamento_total"),
        F.date_trunc("hour", as_timestamp_ntz(pick)).cast("timestamp_ntz").alias("tempoLocacao"),
        F.date_trunc("hour", as_timestamp_ntz(ret)).cast("timestamp_ntz").alias("tempoEntrega"))


def rental_returns_before_pickup(fact: DataFrame) -> DataFrame:
    """Rentals whose repaired return date precedes the pick-up date, with the gap in days."""
    return fact.filter(F.col("dataEntrega") < F.col("dataLocacao")).select(
        "idLocacao", "idCliente", "dataLocacao", "dataEntrega",
        F.datediff("dataEntrega", "dataLocacao").alias("dias"))


def rental_revenue_by_month(fact: DataFrame) -> DataFrame:
    monthly = fact.filter(F.col("dataLocacao").isNotNull()).groupBy(
        F.trunc("dataLocacao", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("n_locacoes"),
        F.sum("faturamento_total").cast("decimal(38,2)").alias("faturamento"))
    return with_running_total(monthly, "mes", "faturamento", "faturamento_acumulado")


def customer_spelling_variants(log: DataFrame) -> DataFrame:
    """Customers whose name or city is written differently across their rentals.

    Counts the distinct spellings of each and the rentals involved, so the
    customer dimension's choice (the earliest rental's spelling) can be
    reviewed.
    """
    rentals = one_row_per_rental(log)
    per_customer = rentals.groupBy("idCliente").agg(
        F.countDistinct("nomeCliente").alias("grafias_nome"),
        F.countDistinct("cidadeCliente").alias("grafias_cidade"),
        F.count(F.lit(1)).alias("locacoes"))
    return per_customer.filter((F.col("grafias_nome") > 1) | (F.col("grafias_cidade") > 1))


def rental_constraints(log: DataFrame) -> DataFrame:
    """Violations of the rental model's rules over every physical row of the log."""
    dated = log.withColumns({
        "__loc": parse_flexible_date(F.col("dataLocacao")),
        "__ent": parse_flexible_date(F.col("dataEntrega"))})
    return count_violations([
        ("pk_locacao", "pk", log, ["idLocacao"]),
        ("nn_data_locacao", "nn", dated, ["__loc"]),
        ("nn_data_entrega", "nn", dated, ["__ent"]),
        ("ck_entrega_apos_locacao", "expr", dated,
         F.col("__loc").isNotNull() & F.col("__ent").isNotNull() & (F.col("__ent") < F.col("__loc"))),
        ("ck_diarias", "expr", log, F.col("qtdDiaria").isNull() | (F.col("qtdDiaria") < 1)),
        ("fd_cliente", "fd", log, ["idCliente"], CUSTOMER_COLS),
        ("fd_carro", "fd", log, ["idCarro"], CAR_COLS),
        ("fd_vendedor", "fd", log, ["idVendedor"], SELLER_COLS),
    ])


def rental_star_model(log: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Normalize the log and publish the star; returns every written table by name."""
    fuels = rental_dim_fuel(log)
    tables = {
        "combustivel": fuels,
        "clientes": rental_dim_customer(log),
        "vendedores": sellers(log),
        "carros": cars(log, fuels),
        "locacoes": rental_records(log),
        "dim_clientes": rental_dim_customer(log),
        "dim_vendedores": rental_dim_seller(log),
        "dim_carros": rental_dim_car(log, fuels),
        "dim_tempo": rental_dim_time(log),
        "fato_locacoes": rental_fact(log),
    }
    written = {}
    for name, df in tables.items():
        path = sink_parquet(df, out_root, name)
        written[name] = df.sparkSession.read.parquet(path)
    return written


# Jobs over a folder of tables ------------------------------------------------------------


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rental_log")


def repair_rental_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return repair_rental_dates(_log(spark, root))


def rental_records_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_records(_log(spark, root))


def rental_double_bookings_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_double_bookings(_log(spark, root))


def rental_dim_fuel_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_dim_fuel(_log(spark, root))


def rental_dim_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_dim_customer(_log(spark, root))


def rental_dim_seller_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_dim_seller(_log(spark, root))


def rental_dim_car_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_dim_car(_log(spark, root))


def rental_dim_time_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_dim_time(_log(spark, root))


def rental_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_fact(_log(spark, root))


def rental_revenue_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_revenue_by_month(rental_fact(_log(spark, root)))


def rental_returns_before_pickup_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_returns_before_pickup(rental_fact(_log(spark, root)))


def customer_spelling_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_spelling_variants(_log(spark, root))


def rental_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_constraints(_log(spark, root))


def rental_star_model_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish the star and report each written table with its row count."""
    written = rental_star_model(_log(spark, root), out_root or work_path(spark, "rental_star"))
    counts = [df.agg(F.count(F.lit(1)).alias("linhas")).select(F.lit(name).alias("tabela"), "linhas")
              for name, df in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Reference SQL (DuckDB dialect) stating each answer over the raw tables ---------------


def _date_sql(column: str) -> str:
    t = f"trim({column})"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9.]+') AND length(replace({t}, '.', '')) = 8 "
            f"THEN try_strptime(replace({t}, '.', ''), '%Y%m%d')::DATE "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d')::DATE END")


RENTALS_SQL = f"""
SELECT DISTINCT *, {_date_sql('dataLocacao')} AS data_locacao, {_date_sql('dataEntrega')} AS data_entrega
FROM rental_log
"""

REPAIR_RENTAL_DATES_SQL = f"SELECT idLocacao, data_locacao, data_entrega FROM ({RENTALS_SQL})"

RENTAL_DIM_FUEL_SQL = """
SELECT row_number() OVER (ORDER BY f)::INT AS idCombustivel, f AS tipoCombustivel
FROM (SELECT DISTINCT trim(tipoCombustivel) AS f FROM rental_log WHERE trim(tipoCombustivel) <> '')
"""


def _earliest_sql(key: str, cols: str) -> str:
    return (f"SELECT {key}, {cols} FROM rental_log "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY idLocacao) = 1")


RENTAL_DIM_CUSTOMER_SQL = _earliest_sql("idCliente", "nomeCliente, cidadeCliente, estadoCliente, paisCliente")

RENTAL_DIM_SELLER_SQL = f"""
SELECT idVendedor, nomeVendedor,
       CASE sexoVendedor WHEN 0 THEN 'Masculino' WHEN 1 THEN 'Feminino' ELSE 'Não Informado' END AS sexo,
       estadoVendedor
FROM ({_earliest_sql('idVendedor', 'nomeVendedor, sexoVendedor, estadoVendedor')})
"""

RENTAL_DIM_CAR_SQL = f"""
SELECT idCarro, chassiCarro, marcaCarro, modeloCarro, anoCarro, nullif(trim(tipoCombustivel), '')
       AS tipoCombustivel
FROM ({_earliest_sql('idCarro', 'chassiCarro, marcaCarro, modeloCarro, anoCarro, tipoCombustivel')})
"""

RENTAL_DIM_TIME_SQL = f"""
SELECT d::TIMESTAMP AS dataHora, year(d)::INT AS ano, month(d)::INT AS mes, day(d)::INT AS dia, 0 AS hora,
       strftime(d, '%W')::INT AS semana_do_ano, quarter(d)::INT AS trimestre
FROM (SELECT data_locacao AS d FROM ({RENTALS_SQL}) UNION SELECT data_entrega FROM ({RENTALS_SQL}))
WHERE d IS NOT NULL
"""

RENTAL_FACT_SQL = f"""
SELECT idLocacao, idCliente, idCarro, idVendedor, data_locacao AS dataLocacao, data_entrega AS dataEntrega,
       qtdDiaria, vlrDiaria, qtdDiaria * vlrDiaria AS faturamento_total,
       data_locacao::TIMESTAMP AS tempoLocacao, data_entrega::TIMESTAMP AS tempoEntrega
FROM ({RENTALS_SQL})
"""

RENTAL_REVENUE_BY_MONTH_SQL = f"""
SELECT mes, n_locacoes, faturamento, (sum(faturamento) OVER (ORDER BY mes))::DECIMAL(38,2)
       AS faturamento_acumulado
FROM (SELECT date_trunc('month', dataLocacao)::DATE AS mes, count(*) AS n_locacoes,
             sum(faturamento_total)::DECIMAL(38,2) AS faturamento
      FROM ({RENTAL_FACT_SQL}) WHERE dataLocacao IS NOT NULL GROUP BY 1)
"""

RENTAL_CONSTRAINTS_SQL = f"""
WITH r AS (SELECT *, {_date_sql('dataLocacao')} AS dl, {_date_sql('dataEntrega')} AS de FROM rental_log)
SELECT 'pk_locacao' AS regra, (SELECT count(*) FROM (SELECT idLocacao FROM r GROUP BY idLocacao
        HAVING count(*) > 1)) + (SELECT count(*) FROM r WHERE idLocacao IS NULL) AS violacoes
UNION ALL SELECT 'nn_data_locacao', (SELECT count(*) FROM r WHERE dl IS NULL)
UNION ALL SELECT 'nn_data_entrega', (SELECT count(*) FROM r WHERE de IS NULL)
UNION ALL SELECT 'ck_entrega_apos_locacao', (SELECT count(*) FROM r WHERE de < dl)
UNION ALL SELECT 'ck_diarias', (SELECT count(*) FROM r WHERE qtdDiaria IS NULL OR qtdDiaria < 1)
UNION ALL SELECT 'fd_cliente', (SELECT count(*) FROM (SELECT idCliente FROM (SELECT DISTINCT idCliente,
        nomeCliente, cidadeCliente, estadoCliente, paisCliente FROM r) GROUP BY idCliente HAVING count(*) > 1))
UNION ALL SELECT 'fd_carro', (SELECT count(*) FROM (SELECT idCarro FROM (SELECT DISTINCT idCarro,
        chassiCarro, marcaCarro, modeloCarro, anoCarro FROM r) GROUP BY idCarro HAVING count(*) > 1))
UNION ALL SELECT 'fd_vendedor', (SELECT count(*) FROM (SELECT idVendedor FROM (SELECT DISTINCT idVendedor,
        nomeVendedor, sexoVendedor, estadoVendedor FROM r) GROUP BY idVendedor HAVING count(*) > 1))
"""

RENTAL_RETURNS_BEFORE_PICKUP_SQL = f"""
SELECT idLocacao, idCliente, dataLocacao, dataEntrega, datediff('day', dataLocacao, dataEntrega) AS dias
FROM ({RENTAL_FACT_SQL}) WHERE dataEntrega < dataLocacao
"""

CUSTOMER_SPELLING_VARIANTS_SQL = """
SELECT idCliente, count(DISTINCT nomeCliente) AS grafias_nome, count(DISTINCT cidadeCliente) AS grafias_cidade,
       count(*) AS locacoes
FROM (SELECT DISTINCT * FROM rental_log) GROUP BY idCliente
HAVING count(DISTINCT nomeCliente) > 1 OR count(DISTINCT cidadeCliente) > 1
"""
