"""DuckDB statements of what the attribution queries return.

These are independent restatements in plain SQL, used by the test suite to
check the Spark jobs over the same tables (registered as views under their
table names). They share one chain of common table expressions; each
constant selects one named step from it. The SQL uses window functions
where the Spark jobs use aggregate-and-join, so the two are not the same
plan written twice.
"""

from channelmix.functions.calendar import MONTH_NAMES
from channelmix.functions.money import MONEY_SYMBOLS, PLAIN_NUMBER

_MONTHS = "[" + ", ".join(f"'{m}'" for m in MONTH_NAMES) + "]"
_MONTH_ALTERNATION = "|".join(m.lower() for m in MONTH_NAMES)


def _money(col: str) -> str:
    stripped = f"regexp_replace({col}, '{MONEY_SYMBOLS}', '', 'g')"
    return f"(CASE WHEN regexp_matches({stripped}, '{PLAIN_NUMBER}') THEN CAST(trim({stripped}) AS DOUBLE) END)"


def _order_day(col: str) -> str:
    return (
        f"CAST(COALESCE(TRY_STRPTIME(regexp_extract({col}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d'), "
        f"TRY_STRPTIME(regexp_extract({col}, '^([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})', 1), '%m/%d/%Y')) AS DATE)"
    )


def _first_of_month(year: str, month: str) -> str:
    return f"make_date(CAST({year} AS BIGINT), CAST(list_position({_MONTHS}, {month}) AS BIGINT), 1)"


def _us_date(d: str) -> str:
    return f"strftime({d}, '%m/%d/%Y')"


def _calendar(d: str) -> str:
    return f"CAST(year({d}) AS INTEGER) AS year, strftime({d}, '%B') AS month, CAST(day({d}) AS INTEGER) AS day"


def _whole(x: str) -> str:
    half = f"(floor({x}) + 0.5)"
    return f"(round_even(CASE WHEN abs({x} - {half}) <= 1e-6 THEN {half} ELSE {x} END, 0) + 0.0)"


def _history(table: str) -> str:
    return (
        f"SELECT row_no, sku, market_place AS marketplace, CAST(year AS INTEGER) AS year, month, "
        f"CAST(day AS INTEGER) AS day, CAST(trunc(CAST(qty AS DOUBLE)) AS INTEGER) AS qty, "
        f"CAST(unit_price AS DOUBLE) AS unit_price FROM {table}"
    )


def _base_name(col: str) -> str:
    return f"regexp_extract({col}, '([^/]*)$', 1)"


def _file_month(col: str) -> str:
    found = f"regexp_extract(lower({_base_name(col)}), '({_MONTH_ALTERNATION})', 1)"
    return f"(upper(substr({found}, 1, 1)) || substr({found}, 2))"


def _file_year(col: str) -> str:
    return f"CAST(NULLIF(regexp_extract({_base_name(col)}, '(^|[^0-9])((19|20)[0-9]{{2}})([^0-9]|$)', 2), '') AS INTEGER)"


def _daily(source: str) -> str:
    return (
        f"SELECT sku, marketplace, sale_date, {_calendar('sale_date')}, SUM(qty) AS qty, "
        f"AVG(unit_price) AS unit_price FROM {source} GROUP BY sku, marketplace, sale_date"
    )


def _daily_report(source: str, sales_type: str, channel: str) -> str:
    return f"""SELECT l.brand, d.marketplace AS country, '{channel}' AS sales_channel, l.product_group, d.sku,
        '{sales_type}' AS sales_type, {_us_date('d.sale_date')} AS date, d.year, d.month, d.day,
        COALESCE(d.qty, 0) AS qty, COALESCE(s.out_of_stock_days, 0) AS out_of_stock_days,
        COALESCE(d.unit_price, 0) AS unit_price, COALESCE(d.qty, 0) * COALESCE(d.unit_price, 0) AS revenue
      FROM {source} d
      LEFT JOIN stock_sku s ON s.sku = d.sku AND s.marketplace = d.marketplace AND s.year = d.year AND s.month = d.month
      LEFT JOIN lookup l ON l.sku = d.sku"""


def _rollup(source: str, sales_type: str, channel: str) -> str:
    return f"""SELECT c.brand, r.marketplace AS country, '{channel}' AS sales_channel, c.product_group, r.sku,
        '{sales_type}' AS sales_type, {_us_date(_first_of_month('r.year', 'r.month'))} AS date, r.year, r.month,
        COALESCE(SUM(r.qty), 0) AS sales_qty, AVG(r.unit_price) AS avg_sale_price,
        COALESCE(SUM(r.qty), 0) * AVG(r.unit_price) AS revenue
      FROM {source} r JOIN complete c ON c.sku = r.sku
      GROUP BY c.brand, r.marketplace, c.product_group, r.sku, r.year, r.month"""


def _reallocated_summary(col: str, sales_type: str) -> str:
    return f"""SELECT l.brand, r.marketplace AS country, 'Amazon' AS sales_channel, l.product_group, r.sku,
        '{sales_type}' AS sales_type, {_us_date(_first_of_month('r.year', 'r.month'))} AS date, r.year, r.month,
        r.{col} AS sales_qty, r.avg_sale_price, r.{col} * r.avg_sale_price AS revenue
      FROM realloc r LEFT JOIN lookup l ON l.sku = r.sku"""


def _reallocated_report(col: str, sales_type: str) -> str:
    return f"""SELECT l.brand, r.marketplace AS country, 'Amazon' AS sales_channel, l.product_group, r.sku,
        '{sales_type}' AS sales_type, {_us_date(_first_of_month('r.year', 'r.month'))} AS date, r.year, r.month,
        COALESCE(r.{col}, 0) AS qty, COALESCE(s.out_of_stock_days, 0) AS out_of_stock_days,
        COALESCE(r.avg_sale_price, 0) AS avg_sale_price, COALESCE(r.{col}, 0) * COALESCE(r.avg_sale_price, 0) AS revenue
      FROM realloc r
      LEFT JOIN stock_sku s ON s.sku = r.sku AND s.marketplace = r.marketplace AND s.year = r.year AND s.month = r.month
      LEFT JOIN lookup l ON l.sku = r.sku"""


ATTRIBUTION_CHAIN = f"""
WITH
read_orders AS (
  SELECT order_item_id, source_file, file_row, order_date, market_place AS marketplace, asin, price, qty,
         refunded, sales_channel, customer_pays
  FROM order_lines),
typed_orders AS (
  SELECT o.*, {_money('price')} AS price_num, {_money('customer_pays')} AS pays_num,
         {_order_day('order_date')} AS sale_date
  FROM read_orders o),
clean_currency AS (SELECT source_file, file_row, price_num AS price, pays_num AS customer_pays FROM typed_orders),
calendar_parts AS (SELECT source_file, file_row, sale_date, {_calendar('sale_date')} FROM typed_orders),
parse_orders AS (
  SELECT order_item_id, sale_date, {_calendar('sale_date')}, marketplace, asin, price_num AS price,
         pays_num AS customer_pays, qty, price_num / qty AS unit_price, refunded, sales_channel
  FROM typed_orders
  WHERE price_num IS NOT NULL AND pays_num IS NOT NULL AND qty IS NOT NULL AND qty <> 0),
sku_map AS (SELECT asin, sku FROM asin_sku_map WHERE sku IS NOT NULL),
map_asin_to_sku AS (
  SELECT p.order_item_id, m.sku, p.marketplace, p.sale_date, p.year, p.month, p.day, p.sales_channel,
         p.qty, p.price, p.unit_price
  FROM parse_orders p JOIN sku_map m ON m.asin = p.asin),
amazon_orders AS (SELECT * FROM map_asin_to_sku WHERE sales_channel IS DISTINCT FROM 'Non-Amazon'),
non_amazon_orders AS (SELECT * FROM map_asin_to_sku WHERE sales_channel = 'Non-Amazon'),
price_limits AS (
  SELECT row_no, sku, year, month, normal_price, liquidation_limit,
         normal_price * (1 - liquidation_limit) AS price_limit
  FROM price_rules),
liquidation_orders AS (
  SELECT a.* FROM amazon_orders a
  JOIN price_limits l ON l.sku = a.sku AND l.year = a.year AND l.month = a.month
  WHERE l.price_limit IS NOT NULL AND a.unit_price <= l.price_limit),
orders_without_limit AS (
  SELECT a.* FROM amazon_orders a
  WHERE NOT EXISTS (SELECT 1 FROM price_limits l WHERE l.sku = a.sku AND l.year = a.year AND l.month = a.month
                    AND l.price_limit IS NOT NULL)),
liquidation_units_by_country_month AS (
  SELECT sku, marketplace, year, month, SUM(qty) AS units, COUNT(*) AS lines
  FROM liquidation_orders GROUP BY ALL),
daily_amazon_sales AS ({_daily('amazon_orders')}),
daily_liquidation_sales AS ({_daily('liquidation_orders')}),
daily_non_amazon_sales AS ({_daily('non_amazon_orders')}),
net_of_liquidations AS (
  SELECT a.sku, a.marketplace, a.sale_date, a.year, a.month, a.day, a.qty - COALESCE(l.qty, 0) AS qty, a.unit_price
  FROM daily_amazon_sales a
  LEFT JOIN daily_liquidation_sales l ON l.sku = a.sku AND l.marketplace = a.marketplace AND l.sale_date = a.sale_date),
promotions_typed AS ({_history('promotions')}),
shopify_typed AS ({_history('shopify_orders')}),
wholesale_typed AS ({_history('wholesale_orders')}),
parse_history AS (
  SELECT 'promotions' AS source, * FROM promotions_typed
  UNION ALL SELECT 'shopify' AS source, * FROM shopify_typed
  UNION ALL SELECT 'wholesale' AS source, * FROM wholesale_typed),
promotion_units AS (
  SELECT sku, marketplace, year, month, day, COALESCE(SUM(qty), 0) AS promo_qty
  FROM (SELECT DISTINCT sku, marketplace, year, month, day, qty, unit_price FROM promotions_typed)
  GROUP BY ALL),
net_of_promotions AS (
  SELECT n.sku, n.marketplace, n.sale_date, n.year, n.month, n.day, n.qty - COALESCE(p.promo_qty, 0) AS qty, n.unit_price
  FROM net_of_liquidations n
  LEFT JOIN promotion_units p ON p.sku = n.sku AND p.marketplace = n.marketplace AND p.year = n.year
       AND p.month = n.month AND p.day = n.day),
lookup AS (
  SELECT sku, brand, product_group FROM sku_products
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY row_no) = 1),
complete AS (SELECT * FROM lookup WHERE brand IS NOT NULL AND product_group IS NOT NULL),
read_ppc_workbooks AS (
  SELECT source_file,
         CASE WHEN date IS NOT NULL THEN CAST(year(d) AS INTEGER) ELSE year END AS year,
         CASE WHEN date IS NOT NULL THEN strftime(d, '%B') ELSE month END AS month,
         CASE WHEN date IS NOT NULL THEN CAST(day(d) AS INTEGER) ELSE day END AS day,
         market_place AS marketplace, asin, ppc_orders
  FROM (SELECT *, CAST(TRY_STRPTIME(regexp_extract(date, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1), '%Y-%m-%d') AS DATE) AS d
        FROM ad_orders_daily)),
dedupe_ppc AS (SELECT DISTINCT marketplace, asin, year, month, day, ppc_orders FROM read_ppc_workbooks),
ppc_by_sku AS (
  SELECT DISTINCT d.marketplace, m.sku, d.year, d.month, d.day, d.ppc_orders
  FROM dedupe_ppc d JOIN sku_map m ON m.asin = d.asin),
enrich_product AS (
  SELECT p.marketplace, p.sku, p.year, p.month, p.day, p.ppc_orders, l.brand, l.product_group
  FROM ppc_by_sku p LEFT JOIN lookup l ON l.sku = p.sku),
ppc_by_product_group AS (
  SELECT marketplace, year, month, brand, product_group, COALESCE(SUM(ppc_orders), 0) AS ppc_orders
  FROM enrich_product WHERE brand IS NOT NULL AND product_group IS NOT NULL GROUP BY ALL),
period_from_filename AS (
  SELECT source_file, {_file_year('source_file')} AS year, {_file_month('source_file')} AS month
  FROM (SELECT DISTINCT source_file FROM stock_reports)),
read_stockouts AS (
  SELECT source_file, file_row, market_place AS marketplace, asin, out_of_stock_days,
         {_file_year('source_file')} AS year, {_file_month('source_file')} AS month
  FROM stock_reports),
dedupe_stockouts AS (
  SELECT marketplace, asin, year, month, MIN(out_of_stock_days) AS out_of_stock_days
  FROM read_stockouts GROUP BY ALL),
stock_sku AS (
  SELECT d.marketplace, m.sku, d.year, d.month, d.out_of_stock_days
  FROM dedupe_stockouts d JOIN sku_map m ON m.asin = d.asin
  QUALIFY row_number() OVER (PARTITION BY d.marketplace, m.sku, d.year, d.month ORDER BY d.asin) = 1),
attach_stockout_days AS (
  SELECT a.sku, a.marketplace, a.sale_date, a.year, a.month, a.day, a.qty, a.unit_price,
         COALESCE(s.out_of_stock_days, 0) AS out_of_stock_days
  FROM daily_amazon_sales a
  LEFT JOIN stock_sku s ON s.sku = a.sku AND s.marketplace = a.marketplace AND s.year = a.year AND s.month = a.month),
monthly_net_sales AS (
  SELECT n.sku, n.marketplace, n.year, n.month, c.brand, c.product_group,
         SUM(n.qty) AS product_sum, AVG(n.unit_price) AS avg_sale_price
  FROM net_of_promotions n JOIN complete c ON c.sku = n.sku GROUP BY ALL),
sku_share_full AS (
  SELECT m.*, {_first_of_month('m.year', 'm.month')} AS month_start,
         CASE WHEN SUM(product_sum) OVER grp = 0 THEN 0.0 ELSE product_sum / SUM(product_sum) OVER grp END AS portion
  FROM monthly_net_sales m
  WINDOW grp AS (PARTITION BY marketplace, year, month, brand, product_group)),
smooth_full AS (
  SELECT *, AVG(portion) OVER (PARTITION BY sku, marketplace ORDER BY month_start
                               ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS smoothed_portion
  FROM sku_share_full),
smooth_positional_full AS (
  SELECT b.sku, b.marketplace, b.year, b.month, b.portion, a.smoothed_portion
  FROM (SELECT sku, smoothed_portion,
               row_number() OVER (PARTITION BY sku ORDER BY marketplace, month_start) AS pos FROM smooth_full) a
  JOIN (SELECT sku, marketplace, year, month, portion,
               row_number() OVER (PARTITION BY sku ORDER BY month_start, marketplace) AS pos FROM smooth_full) b
    ON a.sku = b.sku AND a.pos = b.pos),
realloc AS (
  SELECT m.sku, m.marketplace, m.year, m.month,
         {_whole('m.product_sum')} AS product_sum,
         {_whole('m.avg_sale_price')} AS avg_sale_price,
         {_whole('g.ppc_orders * s.smoothed_portion')} AS ppc_orders,
         {_whole('m.product_sum - g.ppc_orders * s.smoothed_portion')} AS organic_orders
  FROM monthly_net_sales m
  JOIN smooth_full s ON s.sku = m.sku AND s.marketplace = m.marketplace AND s.year = m.year AND s.month = m.month
  LEFT JOIN ppc_by_product_group g ON g.marketplace = m.marketplace AND g.year = m.year AND g.month = m.month
       AND g.brand = m.brand AND g.product_group = m.product_group),
realloc_positional AS (
  SELECT m.sku, m.marketplace, m.year, m.month,
         {_whole('m.product_sum')} AS product_sum,
         {_whole('m.avg_sale_price')} AS avg_sale_price,
         {_whole('g.ppc_orders * s.smoothed_portion')} AS ppc_orders,
         {_whole('m.product_sum - g.ppc_orders * s.smoothed_portion')} AS organic_orders
  FROM monthly_net_sales m
  JOIN smooth_positional_full s ON s.sku = m.sku AND s.marketplace = m.marketplace AND s.year = m.year AND s.month = m.month
  LEFT JOIN ppc_by_product_group g ON g.marketplace = m.marketplace AND g.year = m.year AND g.month = m.month
       AND g.brand = m.brand AND g.product_group = m.product_group),
split_ppc_organic AS (
  SELECT sku, marketplace, year, month, 'PPC' AS sales_type, ppc_orders AS qty, avg_sale_price FROM realloc
  UNION ALL
  SELECT sku, marketplace, year, month, 'Organic' AS sales_type, organic_orders AS qty, avg_sale_price FROM realloc),
groups_without_ppc AS (
  SELECT m.marketplace, m.year, m.month, m.brand, m.product_group, COUNT(*) AS skus, SUM(m.product_sum) AS product_sum
  FROM monthly_net_sales m
  WHERE NOT EXISTS (SELECT 1 FROM ppc_by_product_group g WHERE g.marketplace = m.marketplace AND g.year = m.year
                    AND g.month = m.month AND g.brand = m.brand AND g.product_group = m.product_group)
  GROUP BY ALL),
daily_amazon_report AS ({_daily_report('daily_amazon_sales', '', 'Amazon')}),
daily_liquidation_report AS ({_daily_report('daily_liquidation_sales', 'Liquidation', 'Amazon')}),
daily_non_amazon_report AS ({_daily_report('daily_non_amazon_sales', '', 'Non-Amazon')}),
total_daily_sales AS (SELECT * FROM daily_amazon_report UNION ALL SELECT * FROM daily_non_amazon_report),
ppc_report AS ({_reallocated_report('ppc_orders', 'PPC')}),
organic_report AS ({_reallocated_report('organic_orders', 'Organic')}),
summary_liquidations AS ({_rollup('daily_liquidation_sales', 'Liquidations', 'Amazon')}),
summary_non_amazon AS ({_rollup('daily_non_amazon_sales', 'Non-Amazon', 'Amazon')}),
summary_promotions AS ({_rollup('(SELECT DISTINCT sku, marketplace, year, month, day, qty, unit_price FROM promotions_typed)', 'Promotions', 'Amazon')}),
summary_shopify AS ({_rollup('(SELECT DISTINCT sku, marketplace, year, month, day, qty, unit_price FROM shopify_typed)', 'Shopify', 'Non-Amazon')}),
summary_wholesale AS ({_rollup('(SELECT DISTINCT sku, marketplace, year, month, day, qty, unit_price FROM wholesale_typed)', 'Wholesale', 'Non-Amazon')}),
summary_ppc AS ({_reallocated_summary('ppc_orders', 'PPC')}),
summary_organic AS ({_reallocated_summary('organic_orders', 'Organic')}),
union_sales_types AS (
  SELECT * FROM summary_liquidations UNION ALL BY NAME SELECT * FROM summary_promotions
  UNION ALL BY NAME SELECT * FROM summary_non_amazon UNION ALL BY NAME SELECT * FROM summary_ppc
  UNION ALL BY NAME SELECT * FROM summary_organic UNION ALL BY NAME SELECT * FROM summary_shopify
  UNION ALL BY NAME SELECT * FROM summary_wholesale),
sales_summary AS (
  SELECT u.brand, u.country, u.sales_channel, u.product_group, u.sku, u.sales_type, u.date, u.year, u.month,
         COALESCE(u.sales_qty, 0) AS sales_qty, COALESCE(s.out_of_stock_days, 0) AS out_of_stock_days,
         COALESCE(u.avg_sale_price, 0) AS avg_sale_price, COALESCE(u.revenue, 0) AS revenue
  FROM union_sales_types u
  LEFT JOIN stock_sku s ON s.sku = u.sku AND s.marketplace = u.country AND s.year = u.year AND s.month = u.month),
summary_ppc_positional AS (
  SELECT l.brand, r.marketplace AS country, 'Amazon' AS sales_channel, l.product_group, r.sku, t.sales_type,
         {_us_date(_first_of_month('r.year', 'r.month'))} AS date, r.year, r.month,
         CASE WHEN t.sales_type = 'PPC' THEN r.ppc_orders ELSE r.organic_orders END AS sales_qty, r.avg_sale_price,
         (CASE WHEN t.sales_type = 'PPC' THEN r.ppc_orders ELSE r.organic_orders END) * r.avg_sale_price AS revenue
  FROM realloc_positional r, (VALUES ('PPC'), ('Organic')) t(sales_type)
  LEFT JOIN lookup l ON l.sku = r.sku),
sales_summary_positional AS (
  SELECT * FROM sales_summary WHERE sales_type NOT IN ('PPC', 'Organic')
  UNION ALL
  SELECT u.brand, u.country, u.sales_channel, u.product_group, u.sku, u.sales_type, u.date, u.year, u.month,
         COALESCE(u.sales_qty, 0), COALESCE(s.out_of_stock_days, 0), COALESCE(u.avg_sale_price, 0), COALESCE(u.revenue, 0)
  FROM summary_ppc_positional u
  LEFT JOIN stock_sku s ON s.sku = u.sku AND s.marketplace = u.country AND s.year = u.year AND s.month = u.month),
sales_type_mix AS (
  SELECT sku, country, year, month, sales_type, sales_qty,
         SUM(sales_qty) OVER m AS month_qty,
         CASE WHEN SUM(sales_qty) OVER m = 0 THEN 0.0 ELSE sales_qty / SUM(sales_qty) OVER m END AS type_share
  FROM sales_summary WINDOW m AS (PARTITION BY sku, country, year, month)),
channel_revenue AS (
  SELECT country, year, month, sales_channel, SUM(sales_qty) AS sales_qty, SUM(revenue) AS revenue,
         COUNT(DISTINCT sku) AS skus
  FROM sales_summary GROUP BY ALL),
brand_month_totals AS (
  SELECT brand, country, year, month, sales_type, SUM(sales_qty) AS sales_qty, SUM(revenue) AS revenue, COUNT(*) AS skus
  FROM sales_summary GROUP BY ALL),
raw_orders AS (
  SELECT order_item_id, source_file, file_row, order_date, marketplace, asin, price, customer_pays, qty,
         price_num, pays_num
  FROM typed_orders),
orders_without_price AS (
  SELECT order_item_id, source_file, file_row, order_date, marketplace, asin, price, customer_pays, qty
  FROM raw_orders WHERE price_num IS NULL),
orders_without_unit_price AS (
  SELECT order_item_id, source_file, file_row, order_date, marketplace, asin, price, customer_pays, qty
  FROM raw_orders WHERE price_num IS NOT NULL AND pays_num IS NOT NULL AND (qty IS NULL OR qty = 0)),
unmapped_asins AS (
  SELECT DISTINCT asin FROM parse_orders p WHERE NOT EXISTS (SELECT 1 FROM sku_map m WHERE m.asin = p.asin)),
skus_without_product AS (
  SELECT DISTINCT sku FROM net_of_promotions n WHERE NOT EXISTS (SELECT 1 FROM complete c WHERE c.sku = n.sku)),
data_quality_counts AS (
  SELECT 'orders_without_price' AS check_name, (SELECT COUNT(*) FROM orders_without_price) AS row_count
  UNION ALL SELECT 'orders_without_unit_price', (SELECT COUNT(*) FROM orders_without_unit_price)
  UNION ALL SELECT 'unmapped_asins', (SELECT COUNT(*) FROM unmapped_asins)
  UNION ALL SELECT 'skus_without_product', (SELECT COUNT(*) FROM skus_without_product)
  UNION ALL SELECT 'orders_without_limit', (SELECT COUNT(*) FROM orders_without_limit)),
generate_limits AS (
  SELECT p.sku, CAST(year(m) AS INTEGER) AS year, strftime(m, '%B') AS month,
         29.97 AS normal_price, 0.2 AS liquidation_limit
  FROM sku_products p,
       (SELECT CAST(DATE '2020-06-15' + to_months(CAST(k AS INTEGER)) AS DATE) AS m FROM range(0, 40) r(k)) months
  WHERE m < DATE '2021-03-01'),
stockout_adjusted_units AS (
  SELECT sku, marketplace, year, month, product_sum, out_days AS out_of_stock_days, in_days AS in_stock_days,
         CASE WHEN in_days > 0 THEN product_sum * month_days / in_days END AS adjusted_units
  FROM (SELECT *, greatest(0.0, least(month_days, month_days - out_days)) AS in_days
        FROM (SELECT n.*, COALESCE(s.out_of_stock_days, 0.0) AS out_days,
                     CAST(day(last_day({_first_of_month('n.year', 'n.month')})) AS DOUBLE) AS month_days
              FROM monthly_net_sales n
              LEFT JOIN stock_sku s ON s.sku = n.sku AND s.marketplace = n.marketplace
                                    AND s.year = n.year AND s.month = n.month))),
line_facts AS (
  SELECT market_place AS marketplace, order_item_id, exported_at, source_file, file_row, asin, sales_channel, qty,
         {_money('price')} AS price_num, {_money('customer_pays')} AS pays_num, {_order_day('order_date')} AS sale_date
  FROM order_lines),
line_outcomes AS (
  SELECT marketplace, {_calendar('sale_date')}, COALESCE(qty, 0) AS units,
         row_number() OVER (PARTITION BY order_item_id ORDER BY exported_at DESC, source_file, file_row) = 1 AS newest,
         CASE WHEN price_num IS NULL THEN 'no price'
              WHEN pays_num IS NULL THEN 'no customer pays'
              WHEN COALESCE(qty, 0) = 0 THEN 'no unit price'
              WHEN asin NOT IN (SELECT asin FROM sku_map) THEN 'unmapped'
              WHEN asin NOT IN (SELECT asin FROM sku_map JOIN complete USING (sku)) THEN 'no product'
              WHEN sales_channel = 'Non-Amazon' THEN 'non-amazon'
              WHEN EXISTS (SELECT 1 FROM sku_map m JOIN price_limits l ON l.sku = m.sku
                           WHERE m.asin = f.asin AND l.year = year(f.sale_date) AND l.month = strftime(f.sale_date, '%B')
                             AND f.price_num / f.qty <= l.price_limit) THEN 'liquidation'
              ELSE 'amazon' END AS outcome
  FROM line_facts f),
order_line_reconciliation AS (
  SELECT marketplace, year, month, outcome, count(*) AS lines, sum(units) AS units,
         count(*) FILTER (newest) AS latest_lines, COALESCE(sum(units) FILTER (newest), 0) AS latest_units
  FROM line_outcomes GROUP BY ALL),
limit_generation AS (
  SELECT p.sku, CAST(year(m) AS INTEGER) AS year, strftime(m, '%B') AS month,
         29.97 AS normal_price, 0.2 AS liquidation_limit
  FROM sku_products p,
       (SELECT CAST(DATE '2017-01-01' + to_months(CAST(k AS INTEGER)) AS DATE) AS m FROM range(0, 40) r(k)) months
  WHERE m < DATE '2020-01-31'),
incremental_order_ingest AS (
  SELECT DISTINCT source_file, file_row, order_item_id, exported_at, sale_date, {_calendar('sale_date')},
         marketplace, asin, price_num AS price, pays_num AS customer_pays, qty, refunded, sales_channel
  FROM (SELECT t.*, o.exported_at FROM typed_orders t
        JOIN (SELECT DISTINCT source_file, file_row, exported_at FROM order_lines) o
          ON o.source_file = t.source_file AND o.file_row = t.file_row)),
order_lines_latest AS (
  SELECT order_item_id, source_file, file_row, exported_at, sale_date, marketplace, asin, price, customer_pays,
         qty, refunded, sales_channel
  FROM incremental_order_ingest
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY exported_at DESC, source_file, file_row) = 1),
read_input_tables AS (
  SELECT 'asin_sku_map' AS table_name, COUNT(*) AS row_count, CAST([] AS VARCHAR[]) AS missing_columns FROM asin_sku_map
  UNION ALL SELECT 'sku_products', COUNT(*), CAST([] AS VARCHAR[]) FROM sku_products
  UNION ALL SELECT 'price_rules', COUNT(*), CAST([] AS VARCHAR[]) FROM price_rules
  UNION ALL SELECT 'promotions', COUNT(*), CAST([] AS VARCHAR[]) FROM promotions
  UNION ALL SELECT 'shopify_orders', COUNT(*), CAST([] AS VARCHAR[]) FROM shopify_orders
  UNION ALL SELECT 'wholesale_orders', COUNT(*), CAST([] AS VARCHAR[]) FROM wholesale_orders)
"""

_COLUMNS = {
    "read_orders": "order_item_id, source_file, file_row, order_date, marketplace, asin, price, qty, refunded, sales_channel, customer_pays",
    "clean_currency": "*",
    "calendar_parts": "*",
    "parse_orders": "*",
    "map_asin_to_sku": "*",
    "amazon_orders": "*",
    "non_amazon_orders": "*",
    "price_limits": "*",
    "liquidation_orders": "*",
    "orders_without_limit": "*",
    "liquidation_units_by_country_month": "*",
    "daily_amazon_sales": "*",
    "daily_liquidation_sales": "*",
    "daily_non_amazon_sales": "*",
    "net_of_liquidations": "*",
    "net_of_promotions": "*",
    "parse_history": "*",
    "read_ppc_workbooks": "*",
    "dedupe_ppc": "*",
    "ppc_by_sku": "*",
    "enrich_product": "*",
    "ppc_by_product_group": "*",
    "period_from_filename": "*",
    "read_stockouts": "*",
    "dedupe_stockouts": "*",
    "stockouts_by_sku": "marketplace, sku, year, month, out_of_stock_days",
    "attach_stockout_days": "*",
    "monthly_net_sales": "*",
    "sku_share": "sku, marketplace, year, month, portion",
    "sku_share_report": "sku, marketplace, year, month, portion, brand, product_group",
    "smooth_share": "sku, marketplace, year, month, portion, smoothed_portion",
    "smooth_share_positional": "*",
    "reallocate_ppc": "*",
    "split_ppc_organic": "*",
    "groups_without_ppc": "*",
    "daily_amazon_report": "*",
    "daily_liquidation_report": "*",
    "daily_non_amazon_report": "*",
    "total_daily_sales": "*",
    "ppc_report": "*",
    "organic_report": "*",
    "summary_liquidations": "*",
    "summary_non_amazon": "*",
    "summary_promotions": "*",
    "summary_shopify": "*",
    "summary_wholesale": "*",
    "summary_ppc": "*",
    "summary_organic": "*",
    "union_sales_types": "*",
    "sales_summary": "*",
    "sales_summary_positional": "*",
    "brand_month_totals": "*",
    "sales_type_mix": "*",
    "channel_revenue": "*",
    "orders_without_price": "*",
    "orders_without_unit_price": "*",
    "unmapped_asins": "*",
    "skus_without_product": "*",
    "data_quality_counts": "*",
    "generate_limits": "*",
    "stockout_adjusted_units": "*",
    "order_line_reconciliation": "*",
    "limit_generation": "*",
    "incremental_order_ingest": "*",
    "order_lines_latest": "*",
    "read_input_tables": "*",
    "streaming_daily_sales": "*",
    "streaming_group_ppc": "*",
    "stockout_merge": "*",
    "ppc_daily_merge": "*",
    "summary_partition_refresh": "*",
}

_SOURCES = {
    "stockouts_by_sku": "stock_sku",
    "sku_share": "sku_share_full",
    "sku_share_report": "sku_share_full",
    "smooth_share": "smooth_full",
    "smooth_share_positional": "smooth_positional_full",
    "reallocate_ppc": "realloc",
    "streaming_daily_sales": "daily_amazon_sales",
    "streaming_group_ppc": "ppc_by_product_group",
    "stockout_merge": "dedupe_stockouts",
    "ppc_daily_merge": "dedupe_ppc",
    "summary_partition_refresh": "sales_summary",
}


def query_sql(name: str) -> str:
    """The DuckDB statement of query ``name``."""
    return f"{ATTRIBUTION_CHAIN}\nSELECT {_COLUMNS[name]} FROM {_SOURCES.get(name, name)}"


# One statement per query, by query name.
QUERY_SQL = {name: query_sql(name) for name in _COLUMNS}


def _summary_of(lines: str) -> str:
    """The sales summary over some of the order lines."""
    chain = ATTRIBUTION_CHAIN.replace("WITH\n", f"WITH order_lines AS (SELECT * FROM main.order_lines WHERE {lines}),\n", 1)
    return f"({chain} SELECT *, {_first_of_month('year', 'month')} AS month_start FROM sales_summary)"


SUMMARY_RESTATEMENTS = f"""
SELECT sku, country, year, month, sales_type, COALESCE(n.brand, o.brand) AS brand,
       COALESCE(n.product_group, o.product_group) AS product_group, o.sales_qty AS old_sales_qty,
       n.sales_qty AS new_sales_qty, o.revenue AS old_revenue, n.revenue AS new_revenue
FROM {_summary_of("exported_at < TIMESTAMP '2020-07-01 00:00:00'")} o
FULL JOIN {_summary_of("TRUE")} n USING (sku, country, year, month, sales_type)
WHERE COALESCE(n.month_start, o.month_start) < DATE '2020-07-01'
  AND (o.sales_qty IS NULL OR n.sales_qty IS NULL OR abs(o.sales_qty - n.sales_qty) > 0.005 OR abs(o.revenue - n.revenue) > 0.005)
"""
QUERY_SQL["summary_restatements"] = SUMMARY_RESTATEMENTS

AD_ORDER_RECONCILIATION = f"""{ATTRIBUTION_CHAIN}
SELECT marketplace, year, month, COALESCE(SUM(ppc_orders) FILTER (step = 1), 0) AS reported_orders,
       COALESCE(SUM(ppc_orders) FILTER (step = 2), 0) AS distinct_orders,
       COALESCE(SUM(ppc_orders) FILTER (step = 3), 0) AS mapped_orders,
       COALESCE(SUM(ppc_orders) FILTER (step = 4), 0) AS grouped_orders,
       COALESCE(SUM(ppc_orders) FILTER (step = 5), 0) AS sold_orders,
       COALESCE(SUM(ppc_orders) FILTER (step = 6), 0) AS attributed_units
FROM (SELECT 1 AS step, marketplace, year, month, ppc_orders FROM read_ppc_workbooks
      UNION ALL SELECT 2, marketplace, year, month, ppc_orders FROM dedupe_ppc
      UNION ALL SELECT 3, marketplace, year, month, ppc_orders FROM ppc_by_sku
      UNION ALL SELECT 4, marketplace, year, month, ppc_orders FROM ppc_by_product_group
      UNION ALL SELECT 5, marketplace, year, month, ppc_orders FROM ppc_by_product_group g
        WHERE EXISTS (SELECT 1 FROM monthly_net_sales m WHERE m.marketplace = g.marketplace AND m.year = g.year
                      AND m.month = g.month AND m.brand = g.brand AND m.product_group = g.product_group)
      UNION ALL SELECT 6, marketplace, year, month, ppc_orders FROM realloc)
GROUP BY marketplace, year, month HAVING bool_or(step = 1)
"""

STOCK_COVER = f"""{ATTRIBUTION_CHAIN},
units AS (
  SELECT sku, marketplace, year, month, {_first_of_month('year', 'month')} AS first, CAST(SUM(units) AS BIGINT) AS stock_units
  FROM (SELECT market_place AS marketplace, asin, {_file_year('source_file')} AS year, {_file_month('source_file')} AS month,
               MIN(fulfillable_qty) AS units FROM stock_reports GROUP BY ALL)
  JOIN (SELECT DISTINCT asin, sku FROM sku_map) USING (asin) JOIN complete USING (sku) GROUP BY ALL),
recent AS (
  SELECT u.*, COUNT(*) FILTER (a.sku IS NULL OR a.adjusted_units IS NOT NULL) AS known, COALESCE(SUM(a.adjusted_units), 0) AS total
  FROM units u, (VALUES (0), (1), (2)) back(k)
  LEFT JOIN stockout_adjusted_units a ON a.sku = u.sku AND a.marketplace = u.marketplace
       AND {_first_of_month('a.year', 'a.month')} = CAST(u.first - to_months(k) AS DATE)
  WHERE u.first - to_months(k) >= DATE '2017-01-01' GROUP BY ALL)
SELECT sku, marketplace, year, month, stock_units, CASE WHEN known > 0 THEN total / known END AS monthly_demand,
       CASE WHEN known > 0 AND total / known > 1e-9 THEN stock_units / (total / known) END AS months_of_cover
FROM recent
"""

PRICE_RULES_FROM_SALES = f"""{ATTRIBUTION_CHAIN},
usual AS (
  SELECT r.sku, r.year, r.month, median(a.unit_price) AS price
  FROM (SELECT DISTINCT sku, year, month, {_first_of_month('year', 'month')} AS first FROM limit_generation) r
  JOIN amazon_orders a ON a.sku = r.sku AND a.sale_date < r.first + INTERVAL 1 MONTH AND a.sale_date >= r.first - INTERVAL 11 MONTH
  GROUP BY ALL)
SELECT l.sku, l.year, l.month, COALESCE(u.price, l.normal_price) AS normal_price, l.liquidation_limit
FROM limit_generation l LEFT JOIN usual u ON u.sku = l.sku AND u.year = l.year AND u.month = l.month
"""
QUERY_SQL |= {
    "ad_order_reconciliation": AD_ORDER_RECONCILIATION,
    "stock_cover": STOCK_COVER,
    "price_rules_from_sales": PRICE_RULES_FROM_SALES,
}
