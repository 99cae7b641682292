"""Each table-level job against the SQL that states its answer, at scale 0.01."""

from __future__ import annotations

import pytest

from lakeshore.plans import documents, library, rentals, sales
from lakeshore.plans.films import api, feeds
from tests.helpers import assert_same_rows

CASES = [
    (sales.top_seller_completed_job, sales.TOP_SELLER_COMPLETED_SQL),
    (sales.seller_commission_job, sales.SELLER_COMMISSION_SQL),
    (sales.best_product_in_period_job, sales.BEST_PRODUCT_IN_PERIOD_SQL),
    (sales.top_customer_spend_job, sales.TOP_CUSTOMER_SPEND_SQL),
    (sales.least_sold_by_channel_job, sales.LEAST_SOLD_BY_CHANNEL_SQL),
    (sales.avg_spend_by_state_job, sales.AVG_SPEND_BY_STATE_SQL),
    (sales.avg_qty_by_state_product_job, sales.AVG_QTY_BY_STATE_PRODUCT_SQL),
    (sales.deleted_sale_ids_job, sales.DELETED_SALE_IDS_SQL),
    (sales.dependants_of_lowest_seller_job, sales.DEPENDANTS_OF_LOWEST_SELLER_SQL),
    (sales.monthly_sales_trend_job, sales.MONTHLY_SALES_TREND_SQL),
    (library.books_after_date_job, library.BOOKS_AFTER_DATE_SQL),
    (library.dearest_books_job, library.DEAREST_BOOKS_SQL),
    (library.dearest_books_enriched_job, library.DEAREST_BOOKS_ENRICHED_SQL),
    (library.top_publishers_by_books_job, library.TOP_PUBLISHERS_BY_BOOKS_SQL),
    (library.books_per_author_job, library.BOOKS_PER_AUTHOR_SQL),
    (library.authors_outside_states_job, library.AUTHORS_OUTSIDE_STATES_SQL),
    (library.authors_without_books_job, library.AUTHORS_WITHOUT_BOOKS_SQL),
    (library.author_most_books_job, library.AUTHOR_MOST_BOOKS_SQL),
    (library.library_constraints_job, library.LIBRARY_CONSTRAINTS_SQL),
    (documents.word_count_job, documents.WORD_COUNT_SQL),
    (documents.page_word_count_job, documents.PAGE_WORD_COUNT_SQL),
    (documents.fingerprint_documents_job, documents.FINGERPRINT_DOCUMENTS_SQL),
    (documents.top_even_sum_job, documents.TOP_EVEN_SUM_SQL),
    (documents.ledger_balance_job, documents.LEDGER_BALANCE_SQL),
    (documents.best_three_mean_job, documents.BEST_THREE_MEAN_SQL),
    (documents.order_value_summary_job, documents.ORDER_VALUE_SUMMARY_SQL),
    (documents.above_mean_parts_job, documents.ABOVE_MEAN_PARTS_SQL),
    (rentals.repair_rental_dates_job, rentals.REPAIR_RENTAL_DATES_SQL),
    (rentals.rental_dim_fuel_job, rentals.RENTAL_DIM_FUEL_SQL),
    (rentals.rental_dim_customer_job, rentals.RENTAL_DIM_CUSTOMER_SQL),
    (rentals.rental_dim_seller_job, rentals.RENTAL_DIM_SELLER_SQL),
    (rentals.rental_dim_car_job, rentals.RENTAL_DIM_CAR_SQL),
    (rentals.rental_dim_time_job, rentals.RENTAL_DIM_TIME_SQL),
    (rentals.rental_fact_job, rentals.RENTAL_FACT_SQL),
    (rentals.rental_revenue_by_month_job, rentals.RENTAL_REVENUE_BY_MONTH_SQL),
    (rentals.rental_constraints_job, rentals.RENTAL_CONSTRAINTS_SQL),
    (rentals.rental_returns_before_pickup_job, rentals.RENTAL_RETURNS_BEFORE_PICKUP_SQL),
    (rentals.customer_spelling_variants_job, rentals.CUSTOMER_SPELLING_VARIANTS_SQL),
    (feeds.duplicate_landings_job, feeds.DUPLICATE_LANDINGS_SQL),
    (feeds.late_landings_job, feeds.LATE_LANDINGS_SQL),
    (api.film_certificate_class_job, api.FILM_CERTIFICATE_CLASS_SQL),
    (api.best_film_record_job, api.BEST_FILM_RECORD_SQL),
    (api.female_lead_films_job, api.FEMALE_LEAD_FILMS_SQL),
    (api.filter_cohorts_job, api.FILTER_COHORTS_SQL),
    (api.horror_filmography_roi_job, api.HORROR_FILMOGRAPHY_ROI_SQL),
    (api.director_thriller_films_job, api.DIRECTOR_THRILLER_FILMS_SQL),
    (api.cohort_stats_job, api.COHORT_STATS_SQL),
    (api.career_summary_job, api.CAREER_SUMMARY_SQL),
    (api.cohort_delta_job, api.COHORT_DELTA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck.execute(sql).fetchall())
