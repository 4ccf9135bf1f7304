"""The order and lookup rules as plain SQL (DuckDB dialect), for tests.

Tables are registered as views under their names.  Repeated requests and
picks are dropped with DISTINCT, which is exact because repeats are whole-row
copies.
"""

from __future__ import annotations

ORDERS_CTES = """
WITH req AS (SELECT DISTINCT * FROM smoothie_requests),
pk AS (SELECT DISTINCT * FROM smoothie_picks),
names AS (SELECT DISTINCT FRUIT_NAME AS n FROM fruit_options WHERE FRUIT_NAME IS NOT NULL),
stats AS (
  SELECT p.order_id, count(*) AS n_picks,
    count(*) FILTER (WHERE p.FRUIT_NAME IS NULL OR p.FRUIT_NAME NOT IN (SELECT n FROM names)) AS n_unknown,
    coalesce(string_agg(p.FRUIT_NAME || ' ', '' ORDER BY p.pick_pos), '') AS ingredients
  FROM pk p GROUP BY p.order_id
),
checked AS (
  SELECT r.order_id, r.submitted, r.name_on_order, r.requested_at,
    coalesce(s.n_picks, 0) AS n_picks, coalesce(s.n_unknown, 0) AS n_unknown, s.ingredients,
    coalesce(s.n_picks, 0) BETWEEN 1 AND 5 AND coalesce(s.n_unknown, 0) = 0 AS valid
  FROM req r LEFT JOIN stats s ON s.order_id = r.order_id
),
written AS (SELECT order_id, ingredients, name_on_order FROM checked WHERE valid AND submitted),
wpicks AS (SELECT p.* FROM pk p WHERE p.order_id IN (SELECT order_id FROM written)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC,
    CASE WHEN status = 200 THEN 0 ELSE 1 END, body ASC NULLS LAST, error ASC NULLS LAST) AS rk
  FROM fruit_responses
),
latest AS (SELECT url, fetched_at, status, body, error FROM ranked WHERE rk = 1),
held AS (SELECT DISTINCT order_id, FRUIT_NAME AS n FROM wpicks),
ones AS (SELECT order_id, n AS fruit_1 FROM held),
twos AS (SELECT a.*, b.n AS fruit_2 FROM ones a JOIN held b ON a.order_id = b.order_id AND b.n > a.fruit_1),
threes AS (SELECT a.*, b.n AS fruit_3 FROM twos a JOIN held b ON a.order_id = b.order_id AND b.n > a.fruit_2),
fours AS (SELECT a.*, b.n AS fruit_4 FROM threes a JOIN held b ON a.order_id = b.order_id AND b.n > a.fruit_3),
baskets AS (
  SELECT *, NULL AS fruit_2, NULL AS fruit_3, NULL AS fruit_4 FROM ones
  UNION ALL SELECT *, NULL, NULL FROM twos UNION ALL SELECT *, NULL FROM threes UNION ALL SELECT * FROM fours
)
"""

ORDERS_FINAL = {
    "build_smoothie_orders": "SELECT * FROM written",
    "check_smoothie_selections": "SELECT order_id, submitted, n_picks, n_unknown, valid FROM checked",
    "smoothie_order_rejects": (
        "SELECT order_id, submitted, CASE WHEN n_picks = 0 THEN 'NO_PICKS' WHEN n_picks > 5 THEN 'TOO_MANY_PICKS' "
        "ELSE 'UNKNOWN_ITEM' END AS reason_code FROM checked WHERE NOT valid"
    ),
    "concat_selection": "SELECT order_id, ingredients, n_picks FROM stats",
    "fruit_popularity": (
        "SELECT FRUIT_NAME, count(*) AS n_picks, count(DISTINCT order_id) AS n_orders, "
        "count(DISTINCT order_id) / (SELECT count(*) FROM written) AS order_share FROM wpicks GROUP BY FRUIT_NAME"
    ),
    "fruit_pair_counts": (
        "SELECT a.FRUIT_NAME AS name_a, b.FRUIT_NAME AS name_b, count(*) AS n_orders "
        "FROM (SELECT DISTINCT order_id, FRUIT_NAME FROM wpicks) a "
        "JOIN (SELECT DISTINCT order_id, FRUIT_NAME FROM wpicks) b "
        "ON a.order_id = b.order_id AND a.FRUIT_NAME COLLATE \"binary\" < b.FRUIT_NAME COLLATE \"binary\" GROUP BY 1, 2"
    ),
    # Every order's names are combined with themselves, one position of the basket after the other.
    "suggest_next_fruit": (
        "SELECT fruit_1, fruit_2, fruit_3, fruit_4, n_orders, suggestion, n_with AS n_with_suggestion FROM ("
        "SELECT b.* EXCLUDE (order_id), s.n AS suggestion, count(*) AS n_with, any_value(t.n_orders) AS n_orders, "
        "row_number() OVER (PARTITION BY b.fruit_1, b.fruit_2, b.fruit_3, b.fruit_4 ORDER BY count(*) DESC, s.n) AS place "
        "FROM baskets b JOIN held s ON s.order_id = b.order_id AND s.n NOT IN (b.fruit_1, coalesce(b.fruit_2, ''), coalesce(b.fruit_3, ''), coalesce(b.fruit_4, '')) "
        "JOIN (SELECT fruit_1, fruit_2, fruit_3, fruit_4, count(*) AS n_orders FROM baskets GROUP BY ALL) t "
        "ON t.fruit_1 = b.fruit_1 AND t.fruit_2 IS NOT DISTINCT FROM b.fruit_2 AND t.fruit_3 IS NOT DISTINCT FROM b.fruit_3 "
        "AND t.fruit_4 IS NOT DISTINCT FROM b.fruit_4 GROUP BY b.fruit_1, b.fruit_2, b.fruit_3, b.fruit_4, s.n) WHERE place = 1"
    ),
    "orders_per_day": (
        "SELECT CAST(r.requested_at AT TIME ZONE 'UTC' AS DATE) AS order_date, count(DISTINCT w.order_id) AS n_orders, "
        "count(p.order_id) AS n_items FROM written w JOIN req r ON r.order_id = w.order_id "
        "LEFT JOIN pk p ON p.order_id = w.order_id GROUP BY 1"
    ),
    "unknown_pick_names": (
        "SELECT FRUIT_NAME, count(*) AS n_picks, count(DISTINCT order_id) AS n_orders, "
        "coalesce(lower(regexp_replace(FRUIT_NAME, '^\\s+|\\s+$', '', 'g')) IN "
        "(SELECT lower(regexp_replace(n, '^\\s+|\\s+$', '', 'g')) FROM names), FALSE) AS folded_match "
        "FROM pk WHERE FRUIT_NAME IS NULL OR FRUIT_NAME NOT IN (SELECT n FROM names) GROUP BY FRUIT_NAME"
    ),
    "late_picks": (
        "SELECT p.order_id, p.pick_pos, p.FRUIT_NAME, "
        "(epoch_us(p.picked_at) - epoch_us(r.requested_at)) // 1000000 AS delay_seconds "
        "FROM pk p JOIN req r ON r.order_id = p.order_id WHERE p.picked_at > r.requested_at"
    ),
    "catalog_duplicate_names": (
        "SELECT FRUIT_NAME, count(*) AS n_rows, "
        "coalesce(list(SEARCH_ON ORDER BY catalog_row) FILTER (WHERE SEARCH_ON IS NOT NULL), []) AS search_terms "
        "FROM fruit_options WHERE FRUIT_NAME IS NOT NULL GROUP BY FRUIT_NAME HAVING count(*) >= 2"
    ),
    "first_match_search_term": (
        "SELECT FRUIT_NAME, min(catalog_row) AS catalog_row, (list(SEARCH_ON ORDER BY catalog_row))[1] AS SEARCH_ON "
        "FROM fruit_options WHERE FRUIT_NAME IS NOT NULL GROUP BY FRUIT_NAME"
    ),
    "latest_fruit_responses": "SELECT * FROM latest",
    "fetch_health_by_url": (
        "SELECT r.url, count(*) AS attempts, "
        "count(*) FILTER (WHERE r.status = 200 AND CASE WHEN json_valid(r.body) THEN json_type(r.body) END = 'OBJECT') AS ok_fetches, "
        "count(*) FILTER (WHERE r.status IS NULL OR r.status >= 400) AS failed_fetches, "
        "any_value(l.status) AS last_status, any_value(l.fetched_at) AS last_fetched_at "
        "FROM fruit_responses r JOIN latest l ON l.url = r.url GROUP BY r.url"
    ),
    "smoothie_nutrition_totals": (
        "SELECT p.order_id, count(*) AS n_picks, count(f.url) AS n_known, "
        + ", ".join(
            f"sum(CASE WHEN json_type(f.facts, '$.{n}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(f.facts ->> '$.{n}' AS DOUBLE) END) AS {n}"
            for n in ("calories", "fat", "sugar", "carbohydrates", "protein")
        )
        + " FROM wpicks p LEFT JOIN (SELECT url, body -> '$.nutritions' AS facts FROM latest WHERE status = 200 "
        "AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.nutritions') = 'OBJECT' END) f "
        "ON f.url = 'https://produce-info.example/api/v2/fruit/' || url_encode(p.FRUIT_NAME) GROUP BY p.order_id"
    ),
}


def orders_sql(name: str) -> str:
    """The full DuckDB statement for one order or lookup job."""
    return ORDERS_CTES + ORDERS_FINAL[name]
