"""SQL building blocks shared by the check queries of the jobs.

They restate, in engine-neutral SQL, what the clean click table and the
cleaned (feature) table contain, so each job's check query can start
from the same definitions.
"""

# Clean clicks: earliest delivery per click_id, NaN price as NULL.
CLICKS_CTE = """
clicks AS (
  SELECT click_id, year, month, day, click_order, country, session_id,
         page1_main_category, page2_clothing_model, colour, location,
         model_photography,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         page, received_at
  FROM (SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY received_at) AS rn
        FROM shop_click_log) AS deliveries
  WHERE rn = 1
)"""

# Session metrics over clean clicks.
SESSIONS_CTE = """
sessions AS (
  SELECT session_id,
         count(click_order) AS total_clicks,
         avg(price) AS avg_price,
         count(DISTINCT page2_clothing_model) AS unique_products,
         max(page) AS browsing_depth
  FROM clicks
  WHERE session_id IS NOT NULL
  GROUP BY session_id
)"""

# The cleaned table: clicks with a real date, session metrics, calendar
# fields and the high-price flag.
CLEANED_CTE = """
dated AS (
  SELECT *, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS d
  FROM clicks
),
median_row AS (
  SELECT coalesce(median(price), 100.0) AS median_price FROM clicks
),
cleaned AS (
  SELECT c.click_id, c.year, c.month, c.day, c.click_order, c.country, c.session_id,
         c.page1_main_category, c.page2_clothing_model, c.colour, c.location,
         c.model_photography, c.price, c.page,
         s.total_clicks, s.avg_price, s.unique_products, s.browsing_depth,
         CAST(isodow(c.d) - 1 AS INTEGER) AS weekday,
         CASE WHEN isodow(c.d) >= 6 THEN 1 ELSE 0 END AS weekend,
         CASE WHEN c.price > m.median_price THEN 1 ELSE 0 END AS high_price_preference
  FROM dated AS c
  LEFT JOIN sessions AS s ON c.session_id = s.session_id
  CROSS JOIN median_row AS m
  WHERE c.d IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    """A WITH clause joining the given common table expressions."""
    return "WITH " + ",".join(ctes) + "\n"
