"""Library catalogue queries over ``livro``, ``autor``, ``editora`` and ``endereco``.

Joins are plain equi-joins; Spark's planner picks broadcast or sort-merge
from the table sizes at run time (adaptive execution).  Anti and semi joins
are written as such rather than as outer joins plus null tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text import fold_portuguese_upper
from lakeshore.operators.quality import count_violations
from lakeshore.operators.rank import number_rows, top_k
from lakeshore.sources.tables import read_table

# The three southern Brazilian states, written as the address table spells them upper-cased.
SOUTHERN_STATES = ("RIO GRANDE DO SUL", "PARANÁ", "SANTA CATARINA")


def books_after_date(books: DataFrame, after: dt.date = dt.date(2014, 12, 31)) -> DataFrame:
    return books.filter(F.col("publicacao") > F.lit(after))


def dearest_books(books: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(books, [F.desc("valor"), F.asc("cod")], k)
    return ranked.select("posicao", "cod", "titulo", "valor")


def dearest_books_enriched(books: DataFrame, authors: DataFrame, publishers: DataFrame,
                           k: int = 10) -> DataFrame:
    known = (books.join(authors.select(F.col("codautor").alias("autor"),
                                       F.col("nome").alias("autor_nome")), "autor")
             .join(publishers.select(F.col("codeditora").alias("editora"),
                                     F.col("nome").alias("editora_nome")), "editora"))
    ranked = top_k(known, [F.desc("valor"), F.asc("cod")], k)
    return ranked.select("posicao", "cod", "titulo", "valor", "autor_nome", "editora_nome")


def top_publishers_by_books(books: DataFrame, publishers: DataFrame, addresses: DataFrame,
                            k: int = 5) -> DataFrame:
    counts = books.groupBy(F.col("editora").alias("codeditora")).agg(
        F.count(F.lit(1)).alias("quantidade"))
    placed = (publishers.join(addresses, publishers["endereco"] == addresses["codendereco"])
              .select("codeditora", "nome", "estado", "cidade"))
    joined = placed.join(counts, "codeditora")
    ranked = top_k(joined, [F.desc("quantidade"), F.asc("codeditora")], k)
    return ranked.select("posicao", "codeditora", "nome", "estado", "cidade", "quantidade")


def books_per_author(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Book count per author with books, numbered by the accent-folded upper-case name."""
    counts = books.groupBy(F.col("autor").alias("codautor")).agg(F.count(F.lit(1)).alias("quantidade"))
    rows = authors.join(counts, "codautor").select(
        "codautor", "nome", "nascimento", "quantidade",
        fold_portuguese_upper(F.col("nome")).alias("sort_key"))
    ranked = number_rows(rows, [F.asc("sort_key"), F.asc("codautor")])
    return ranked.select("posicao", "codautor", "nome", "nascimento", "quantidade", "sort_key")


def authors_outside_states(books: DataFrame, authors: DataFrame, publishers: DataFrame,
                           addresses: DataFrame, states=SOUTHERN_STATES) -> DataFrame:
    """Names of authors with some book from a publisher outside ``states``."""
    state = F.upper(F.trim(F.col("estado")))
    outside = addresses.filter(state.isNotNull() & ~state.isin(*states)).select("codendereco")
    pubs = publishers.join(outside, publishers["endereco"] == outside["codendereco"], "left_semi")
    qualifying_books = books.join(pubs, books["editora"] == pubs["codeditora"], "left_semi")
    return (authors.join(qualifying_books, authors["codautor"] == qualifying_books["autor"], "left_semi")
            .select("nome").distinct())


def authors_without_books(books: DataFrame, authors: DataFrame) -> DataFrame:
    return authors.join(books.filter(F.col("autor").isNotNull()),
                        authors["codautor"] == books["autor"], "left_anti").select("codautor", "nome")


def author_most_books(books: DataFrame, authors: DataFrame) -> DataFrame:
    counts = books.groupBy(F.col("autor").alias("codautor")).agg(F.count(F.lit(1)).alias("quantidade"))
    joined = authors.select("codautor", "nome").join(counts, "codautor")
    return top_k(joined, [F.desc("quantidade"), F.asc("codautor")], 1, None).select(
        "codautor", "nome", "quantidade")


def library_constraints(books: DataFrame, authors: DataFrame, publishers: DataFrame,
                        addresses: DataFrame) -> DataFrame:
    """Violations of the catalogue's key, not-null and reference rules, one row per rule."""
    return count_violations([
        ("pk_livro", "pk", books, ["cod"]),
        ("pk_autor", "pk", authors, ["codautor"]),
        ("pk_editora", "pk", publishers, ["codeditora"]),
        ("pk_endereco", "pk", addresses, ["codendereco"]),
        ("nn_livro_autor", "nn", books, ["autor"]),
        ("nn_livro_editora", "nn", books, ["editora"]),
        ("fk_livro_autor", "fk", books, ["autor"], authors, ["codautor"]),
        ("fk_livro_editora", "fk", books, ["editora"], publishers, ["codeditora"]),
        ("fk_editora_endereco", "fk", publishers, ["endereco"], addresses, ["codendereco"]),
    ])


# Jobs over a folder of tables ------------------------------------------------------------


def _t(spark, root, name):
    return read_table(spark, root, name)


def books_after_date_job(spark: SparkSession, root: str) -> DataFrame:
    return books_after_date(_t(spark, root, "livro"))


def dearest_books_job(spark: SparkSession, root: str) -> DataFrame:
    return dearest_books(_t(spark, root, "livro"))


def dearest_books_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    return dearest_books_enriched(_t(spark, root, "livro"), _t(spark, root, "autor"),
                                  _t(spark, root, "editora"))


def top_publishers_by_books_job(spark: SparkSession, root: str) -> DataFrame:
    return top_publishers_by_books(_t(spark, root, "livro"), _t(spark, root, "editora"),
                                   _t(spark, root, "endereco"))


def books_per_author_job(spark: SparkSession, root: str) -> DataFrame:
    return books_per_author(_t(spark, root, "livro"), _t(spark, root, "autor"))


def authors_outside_states_job(spark: SparkSession, root: str) -> DataFrame:
    return authors_outside_states(_t(spark, root, "livro"), _t(spark, root, "autor"),
                                  _t(spark, root, "editora"), _t(spark, root, "endereco"))


def authors_without_books_job(spark: SparkSession, root: str) -> DataFrame:
    return authors_without_books(_t(spark, root, "livro"), _t(spark, root, "autor"))


def author_most_books_job(spark: SparkSession, root: str) -> DataFrame:
    return author_most_books(_t(spark, root, "livro"), _t(spark, root, "autor"))


def library_constraints_job(spark: SparkSession, root: str) -> DataFrame:
    return library_constraints(_t(spark, root, "livro"), _t(spark, root, "autor"),
                               _t(spark, root, "editora"), _t(spark, root, "endereco"))


# Reference SQL (DuckDB dialect) stating each answer over the raw tables ---------------

BOOKS_AFTER_DATE_SQL = "SELECT * FROM livro WHERE publicacao > DATE '2014-12-31'"

DEAREST_BOOKS_SQL = """
SELECT row_number() OVER (ORDER BY valor DESC, cod)::INT AS posicao, cod, titulo, valor
FROM livro ORDER BY valor DESC, cod LIMIT 10
"""

DEAREST_BOOKS_ENRICHED_SQL = """
SELECT row_number() OVER (ORDER BY l.valor DESC, l.cod)::INT AS posicao, l.cod, l.titulo, l.valor,
       a.nome AS autor_nome, e.nome AS editora_nome
FROM livro l JOIN autor a ON l.autor = a.codautor JOIN editora e ON l.editora = e.codeditora
ORDER BY l.valor DESC, l.cod LIMIT 10
"""

TOP_PUBLISHERS_BY_BOOKS_SQL = """
SELECT row_number() OVER (ORDER BY b.q DESC, e.codeditora)::INT AS posicao, e.codeditora, e.nome,
       d.estado, d.cidade, b.q AS quantidade
FROM editora e JOIN endereco d ON e.endereco = d.codendereco
JOIN (SELECT editora, count(*) AS q FROM livro GROUP BY editora) b ON b.editora = e.codeditora
ORDER BY b.q DESC, e.codeditora LIMIT 5
"""

BOOKS_PER_AUTHOR_SQL = """
WITH c AS (SELECT a.codautor, a.nome, a.nascimento, count(*) AS quantidade,
                  translate(upper(a.nome), 'ÁÀÃÉÊÍÓÔÚÇ', 'AAAEEIOOUC') AS sort_key
           FROM autor a JOIN livro l ON l.autor = a.codautor GROUP BY ALL)
SELECT row_number() OVER (ORDER BY sort_key, codautor)::INT AS posicao, codautor, nome, nascimento,
       quantidade, sort_key FROM c
"""

AUTHORS_OUTSIDE_STATES_SQL = """
SELECT DISTINCT a.nome FROM autor a JOIN livro l ON l.autor = a.codautor
JOIN editora e ON l.editora = e.codeditora JOIN endereco d ON e.endereco = d.codendereco
WHERE upper(trim(d.estado)) NOT IN ('RIO GRANDE DO SUL', 'PARANÁ', 'SANTA CATARINA')
"""

AUTHORS_WITHOUT_BOOKS_SQL = """
SELECT codautor, nome FROM autor
WHERE codautor NOT IN (SELECT autor FROM livro WHERE autor IS NOT NULL)
"""

AUTHOR_MOST_BOOKS_SQL = """
SELECT a.codautor, a.nome, count(*) AS quantidade FROM autor a JOIN livro l ON l.autor = a.codautor
GROUP BY a.codautor, a.nome ORDER BY quantidade DESC, a.codautor LIMIT 1
"""

LIBRARY_CONSTRAINTS_SQL = """
SELECT 'pk_livro' AS regra, (SELECT count(*) FROM (SELECT cod FROM livro WHERE cod IS NOT NULL
        GROUP BY cod HAVING count(*) > 1)) + (SELECT count(*) FROM livro WHERE cod IS NULL) AS violacoes
UNION ALL SELECT 'pk_autor', (SELECT count(*) FROM (SELECT codautor FROM autor WHERE codautor IS NOT NULL
        GROUP BY codautor HAVING count(*) > 1)) + (SELECT count(*) FROM autor WHERE codautor IS NULL)
UNION ALL SELECT 'pk_editora', (SELECT count(*) FROM (SELECT codeditora FROM editora
        WHERE codeditora IS NOT NULL GROUP BY codeditora HAVING count(*) > 1))
        + (SELECT count(*) FROM editora WHERE codeditora IS NULL)
UNION ALL SELECT 'pk_endereco', (SELECT count(*) FROM (SELECT codendereco FROM endereco
        WHERE codendereco IS NOT NULL GROUP BY codendereco HAVING count(*) > 1))
        + (SELECT count(*) FROM endereco WHERE codendereco IS NULL)
UNION ALL SELECT 'nn_livro_autor', (SELECT count(*) FROM livro WHERE autor IS NULL)
UNION ALL SELECT 'nn_livro_editora', (SELECT count(*) FROM livro WHERE editora IS NULL)
UNION ALL SELECT 'fk_livro_autor', (SELECT count(*) FROM livro WHERE autor IS NOT NULL
        AND autor NOT IN (SELECT codautor FROM autor WHERE codautor IS NOT NULL))
UNION ALL SELECT 'fk_livro_editora', (SELECT count(*) FROM livro WHERE editora IS NOT NULL
        AND editora NOT IN (SELECT codeditora FROM editora WHERE codeditora IS NOT NULL))
UNION ALL SELECT 'fk_editora_endereco', (SELECT count(*) FROM editora WHERE endereco IS NOT NULL
        AND endereco NOT IN (SELECT codendereco FROM endereco WHERE codendereco IS NOT NULL))
"""
