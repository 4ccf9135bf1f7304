"""Smoothie order and fruit lookup jobs over a folder of tables.

Tables: ``smoothie_requests``, ``smoothie_picks``, ``fruit_options`` and
``fruit_responses``.  Each function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reconcilia.plans import fruit as FR
from reconcilia.plans import orders as O
from reconcilia.session import fresh_path
from reconcilia.sinks.files import stage
from reconcilia.sinks.responses import top_up_responses
from reconcilia.sources.http import fetch_distinct
from reconcilia.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "smoothie_requests"),
        read_table(spark, tables_dir, "smoothie_picks"),
        read_table(spark, tables_dir, "fruit_options"),
    )


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.build_orders(*_tables(spark, tables_dir))


def build_smoothie_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows for every submitted request with a valid selection."""
    return _orders(spark, tables_dir)


def smoothie_order_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose selection breaks a form rule, with the first rule broken."""
    return O.order_rejects(*_tables(spark, tables_dir))


def check_smoothie_selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: pick count, unknown count and validity."""
    return O.selection_report(*_tables(spark, tables_dir))


def concat_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order with picks: the ingredient text in pick order."""
    return O.concat_selection(read_table(spark, tables_dir, "smoothie_picks"))


def fruit_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fruit: picks and orders among written orders, and its share of orders."""
    return O.fruit_popularity(_orders(spark, tables_dir), read_table(spark, tables_dir, "smoothie_picks"))


def fruit_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of different fruits: written orders containing both."""
    return O.fruit_pairs(_orders(spark, tables_dir), read_table(spark, tables_dir, "smoothie_picks"))


def orders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written orders and their items per UTC day."""
    requests, picks, _ = _tables(spark, tables_dir)
    return O.orders_per_day(_orders(spark, tables_dir), requests, picks)


def unknown_pick_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picked names missing from the catalog."""
    return O.unknown_pick_names(read_table(spark, tables_dir, "smoothie_picks"), read_table(spark, tables_dir, "fruit_options"))


def late_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picks recorded after their request."""
    return O.late_picks(read_table(spark, tables_dir, "smoothie_requests"), read_table(spark, tables_dir, "smoothie_picks"))


def catalog_duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog names held by several rows, with their search terms in catalog order."""
    return FR.duplicate_catalog_names(read_table(spark, tables_dir, "fruit_options"))


def first_match_search_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog name: the search term of its first catalog row."""
    return FR.first_match_search_term(read_table(spark, tables_dir, "fruit_options"))


def fruit_lookup_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct picked name: the lookup service URL."""
    return FR.lookup_urls(read_table(spark, tables_dir, "smoothie_picks"))


def latest_fruit_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL: the latest captured response."""
    return FR.latest_responses(read_table(spark, tables_dir, "fruit_responses"))


def fruit_json_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL: the top-level members of its latest response body."""
    return FR.json_attributes(FR.latest_responses(read_table(spark, tables_dir, "fruit_responses")))


def fetch_health_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL: attempts, successes, failures and the latest outcome."""
    return FR.fetch_health(read_table(spark, tables_dir, "fruit_responses"))


def enrich_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picks of written orders with search term, URL, status and response attributes."""
    requests, picks, catalog = _tables(spark, tables_dir)
    return FR.enrich_picks(
        O.build_orders(requests, picks, catalog), picks, catalog, read_table(spark, tables_dir, "fruit_responses")
    )


def smoothie_nutrition_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nutrition facts of every written order, added up over its picks."""
    requests, picks, catalog = _tables(spark, tables_dir)
    return FR.nutrition_totals(O.build_orders(requests, picks, catalog), picks, catalog, read_table(spark, tables_dir, "fruit_responses"))


def fetch_fruit_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch each distinct picked fruit's lookup URL once, on the executors; the stored responses."""
    return stage(spark, fetch_distinct(FR.lookup_urls(read_table(spark, tables_dir, "smoothie_picks")), "url"), "responses")


def refresh_fruit_responses(spark: SparkSession, tables_dir: str, answers_path: str | None = None) -> DataFrame:
    """Per needed lookup URL: the state of its stored response; those missing, failed or old are fetched.

    Answers are added to ``answers_path`` (a new folder unless given), where the next run finds them.
    """
    urls, stored = FR.lookup_urls(read_table(spark, tables_dir, "smoothie_picks")), read_table(spark, tables_dir, "fruit_responses")
    return top_up_responses(spark, urls, stored, answers_path or fresh_path(spark, "answers"))


def suggest_next_fruit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set of fruits picked so far: the fruit that written orders most often hold besides."""
    return O.next_fruits(_orders(spark, tables_dir), read_table(spark, tables_dir, "smoothie_picks"))


def write_smoothie_orders(spark: SparkSession, tables_dir: str, orders_path: str, rejects_path: str) -> tuple[bool, bool]:
    """Append the written orders and the rejected requests (with their reason) to their tables.

    The selection checks are staged once and both outputs are filters of them.
    """
    from pyspark.sql import functions as F

    from reconcilia.sinks.append import write_orders

    checked = stage(spark, O.check_selections(*_tables(spark, tables_dir)), "selection-checks")
    orders = checked.where(F.col("valid") & F.col("submitted")).select("order_id", "ingredients", "name_on_order")
    rejects = checked.where(~F.col("valid")).select("order_id", "submitted", O.first_failed_rule(checked).alias("reason_code"))
    return write_orders(orders, rejects, orders_path, rejects_path)
