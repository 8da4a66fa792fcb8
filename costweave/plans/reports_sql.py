"""Independent SQL statements of the reports, for DuckDB over the stored tables."""

from __future__ import annotations

from costweave.plans.allocation_sql import ALLOCATED_ROWS_SQL, EXPENSE_TOTALS_SQL, RECALCULATED_MART_SQL

_MART = "WITH mart_rows AS (" + RECALCULATED_MART_SQL + ")"

LANDED_COST_SQL = _MART + """
SELECT m.goods_id,
       CAST(coalesce(sum(m.amount) FILTER (WHERE type_expense = 'Прямые расходы'), 0) AS DECIMAL(28,4)) AS direct,
       CAST(coalesce(sum(m.amount) FILTER (WHERE type_expense = 'Складские расходы'), 0) AS DECIMAL(28,4)) AS warehouse,
       CAST(coalesce(sum(m.amount) FILTER (WHERE type_expense = 'Общие расходы'), 0) AS DECIMAL(28,4)) AS general,
       CAST(sum(m.amount) AS DECIMAL(28,4)) AS total,
       any_value(g.amount) AS value
FROM mart_rows m LEFT JOIN ref_goods g ON g.id = m.goods_id
GROUP BY m.goods_id"""

DEPARTMENT_COSTS_SQL = _MART + """
SELECT department_id, CAST(date_trunc('month', date) AS DATE) AS month, type_expense,
       CAST(sum(amount) AS DECIMAL(28,4)) AS amount, count(DISTINCT goods_id) AS goods
FROM mart_rows GROUP BY ALL"""

CLIENT_COSTS_SQL = _MART + """
SELECT g.client_id, CAST(date_trunc('month', m.date) AS DATE) AS month,
       CAST(sum(m.amount) AS DECIMAL(28,4)) AS amount, count(DISTINCT m.goods_id) AS goods
FROM mart_rows m LEFT JOIN ref_goods g ON g.id = m.goods_id GROUP BY ALL"""

CATEGORY_COSTS_SQL = _MART + """, lines AS (""" + EXPENSE_TOTALS_SQL + """),
e AS (SELECT cost_category_id, CAST(date_trunc('month', date) AS DATE) AS month, type_expense,
             CAST(coalesce(sum(amount), 0) AS DECIMAL(28,4)) AS expense FROM lines GROUP BY ALL),
a AS (SELECT cost_category_id, CAST(date_trunc('month', date) AS DATE) AS month, type_expense,
             CAST(sum(amount) AS DECIMAL(28,4)) AS allocated FROM mart_rows GROUP BY ALL)
SELECT e.cost_category_id, e.month, e.type_expense, e.expense,
       CAST(coalesce(a.allocated, 0) AS DECIMAL(28,4)) AS allocated,
       CAST(e.expense - coalesce(a.allocated, 0) AS DECIMAL(28,4)) AS unallocated
FROM e LEFT JOIN a ON a.cost_category_id IS NOT DISTINCT FROM e.cost_category_id
     AND a.month = e.month AND a.type_expense = e.type_expense"""

LATEST_HEADERS_SQL = """
SELECT id, date, type_transfer, out_warehouse_id, in_warehouse_id, headers FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC) AS rn,
           CAST(count(*) OVER (PARTITION BY id) AS INTEGER) AS headers
    FROM doc_transfers) WHERE rn = 1"""

_CHECK = """
SELECT '{child}' AS table_name, '{column}' AS column_name, count(*) AS dangling_rows,
       count(DISTINCT {column}) AS dangling_values
FROM {child} c WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{column})"""

DANGLING_REFERENCES_SQL = "\nUNION ALL".join(
    _CHECK.format(child=c, column=col, parent=p)
    for c, col, p in (
        ("doc_link_goods_transfers", "goods_id", "ref_goods"),
        ("doc_link_goods_transfers", "transfer_id", "doc_transfers"),
        ("reg_goods_location", "goods_id", "ref_goods"),
        ("reg_direct_expenses", "goods_doc_id", "doc_transfers"),
        ("doc_transfers", "out_warehouse_id", "ref_warehouses"),
        ("doc_transfers", "in_warehouse_id", "ref_warehouses"),
        ("ref_warehouses", "department_id", "ref_departments"),
        ("reg_warehouse_expenses", "department_id", "ref_departments"),
        ("ref_warehouses", "country_id", "ref_countries"),
    )
)

ROUTE_COSTS_SQL = """
SELECT route_id, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,4)) AS expense, count(*) AS rows
FROM reg_direct_expenses GROUP BY ALL"""

DISPATCH_VOLUME_SQL = """
SELECT l.sender_warehouse_id, CAST(date_trunc('month', l.date) AS DATE) AS month, count(*) AS movements,
       count(DISTINCT l.goods_id) AS goods, CAST(coalesce(sum(g.amount), 0) AS DECIMAL(28,4)) AS value
FROM reg_goods_location l LEFT JOIN ref_goods g ON g.id = l.goods_id
WHERE l.goods_status = 2 AND l.sender_warehouse_id IS NOT NULL GROUP BY ALL"""

# Exact distinct counts; the Spark query estimates them within a stated error.
GOODS_PER_WAREHOUSE_MONTH_SQL = """
SELECT warehouse_id, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(count(DISTINCT goods_id) AS DOUBLE) AS goods_estimate
FROM reg_goods_location WHERE warehouse_id IS NOT NULL GROUP BY ALL"""

CURRENT_LOCATION_SQL = """
SELECT goods_id, date, registrar_id, registrar_type, warehouse_id, goods_status, movements FROM (
    SELECT *, row_number() OVER (PARTITION BY goods_id
                                 ORDER BY date DESC, registrar_type DESC, registrar_id DESC) AS rn,
           count(*) OVER (PARTITION BY goods_id) AS movements
    FROM reg_goods_location) WHERE rn = 1"""

MONTH_SCAN_SQL = """
SELECT registrar_id, goods_doc_id, date, registrar_type, cost_category_id, amount
FROM reg_direct_expenses
WHERE date >= TIMESTAMP '2024-11-01' AND date < TIMESTAMP '2024-12-01'"""

# Starts from every pool row of every expense row, where the Spark query reduces load times first.
STALE_MONTHS_SQL = """
WITH headers AS (
    SELECT DISTINCT ON (id) * FROM doc_transfers ORDER BY id, date DESC NULLS LAST
), goods AS (SELECT * FROM ref_goods WHERE amount IS NOT NULL),
changes AS (
    SELECT date, created_at AS changed FROM reg_direct_expenses
    UNION ALL SELECT date, created_at FROM reg_warehouse_expenses
    UNION ALL SELECT date, created_at FROM reg_general_expenses
    UNION ALL
    SELECT e.date, greatest(h.created_at, w.created_at, l.created_at, g.created_at)
    FROM reg_direct_expenses e JOIN headers h ON h.id = e.goods_doc_id
    JOIN ref_warehouses w ON w.id = h.out_warehouse_id
    JOIN doc_link_goods_transfers l ON l.transfer_id = h.id JOIN goods g ON g.id = l.goods_id
    UNION ALL
    SELECT e.date, greatest(m.created_at, h.created_at, w.created_at, d.created_at, g.created_at)
    FROM (SELECT registrar_id, cost_category_id, date, max(department_id) AS department_id
          FROM reg_warehouse_expenses GROUP BY ALL) e
    JOIN ref_departments d ON d.id = e.department_id JOIN ref_warehouses w ON w.department_id = d.id
    JOIN reg_goods_location m ON m.sender_warehouse_id = w.id AND m.goods_status = 2
         AND date_trunc('month', m.date) = date_trunc('month', e.date)
    JOIN headers h ON h.id = m.registrar_id JOIN goods g ON g.id = m.goods_id
    UNION ALL
    SELECT e.date, greatest(h.created_at, o.created_at, i.created_at, oc.created_at, ic.created_at, l.created_at,
                            g.created_at)
    FROM reg_general_expenses e
    JOIN headers h ON date_trunc('month', h.date) = date_trunc('month', e.date) AND h.type_transfer = 'Погрузка в машину'
    JOIN ref_warehouses o ON o.id = h.out_warehouse_id JOIN ref_countries oc ON oc.id = o.country_id AND oc.name = 'КИТАЙ'
    JOIN ref_warehouses i ON i.id = h.in_warehouse_id JOIN ref_countries ic ON ic.id = i.country_id AND ic.name <> 'КИТАЙ'
    JOIN doc_link_goods_transfers l ON l.transfer_id = h.id JOIN goods g ON g.id = l.goods_id
), latest AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, max(changed) AS latest_change
    FROM changes WHERE date IS NOT NULL GROUP BY 1
), runs AS (
    SELECT CAST(month || '-01' AS DATE) AS month, max(finished_at) AS calculated_at
    FROM mart_runs WHERE status = 'ok' GROUP BY 1
)
SELECT month, calculated_at, latest_change FROM latest LEFT JOIN runs USING (month)
WHERE calculated_at IS NULL OR calculated_at < latest_change"""

MONTH_END_STOCK_SQL = """
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
last AS (
    SELECT m.month, g.*, row_number() OVER (
        PARTITION BY m.month, g.goods_id ORDER BY g.date DESC, g.registrar_type DESC, g.registrar_id DESC) AS rn
    FROM months m JOIN reg_goods_location g ON g.date < m.month + INTERVAL 1 MONTH)
SELECT l.warehouse_id, l.month, count(*) AS goods, CAST(coalesce(sum(r.amount), 0) AS DECIMAL(28,4)) AS value,
       min(l.date) AS oldest_arrival
FROM last l LEFT JOIN ref_goods r ON r.id = l.goods_id
WHERE rn = 1 AND goods_status = 1 AND warehouse_id IS NOT NULL GROUP BY l.warehouse_id, l.month"""

TRANSIT_TIMES_SQL = """
WITH steps AS (
    SELECT *, lead(goods_status) OVER w AS then_status, lead(warehouse_id) OVER w AS then_warehouse, lead(date) OVER w AS then_date
    FROM reg_goods_location WHERE goods_status IN (1, 2)
    WINDOW w AS (PARTITION BY goods_id ORDER BY date, registrar_type, registrar_id)),
legs AS (
    SELECT sender_warehouse_id, CASE WHEN then_status = 1 THEN then_warehouse END AS to_warehouse_id,
           CAST(date_trunc('month', date) AS DATE) AS month, then_status,
           CASE WHEN then_status = 1 THEN epoch_us(then_date) - epoch_us(date) END / 86400000000 AS days
    FROM steps WHERE goods_status = 2)
SELECT sender_warehouse_id, to_warehouse_id, month, count(*) AS legs, count(days) AS arrived,
       count(*) FILTER (WHERE then_status IS NULL) AS under_way, quantile_cont(days, 0.5) AS median_days,
       list_sort(list(days) FILTER (WHERE days IS NOT NULL))[(9 * count(days) + 9) // 10] AS p90_days
FROM legs GROUP BY ALL"""

_USABLE = "CASE WHEN g.weight > 0 AND isfinite(g.weight) THEN g.weight END"

COST_PER_KG_SQL = _MART + """,
costs AS (
    SELECT goods_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(amount) AS DECIMAL(28,4)) AS cost
    FROM mart_rows GROUP BY ALL),
weighed AS (
    SELECT g.client_id, c.*, g.weight, """ + _USABLE + """ AS kg FROM costs c LEFT JOIN ref_goods g ON g.id = c.goods_id)
SELECT client_id, month, goods_id, cost, weight, CAST(cost AS DOUBLE) / kg AS cost_per_kg,
       CAST(sum(cost) FILTER (WHERE kg IS NOT NULL) OVER c AS DOUBLE) / sum(kg) OVER c AS client_cost_per_kg
FROM weighed WINDOW c AS (PARTITION BY client_id, month)"""

TRANSFER_COSTS_SQL = ALLOCATED_ROWS_SQL + """,
costs AS (
    SELECT CASE WHEN type_expense = 'Прямые расходы' THEN goods_doc_id ELSE pool_ref END AS transfer_id, type_expense, allocated
    FROM alloc WHERE date >= TIMESTAMP '2022-01-01' AND date < TIMESTAMP '2026-01-01'),
sums AS (
    SELECT transfer_id, sum(allocated) FILTER (WHERE type_expense = 'Прямые расходы') AS direct,
           sum(allocated) FILTER (WHERE type_expense = 'Складские расходы') AS warehouse,
           sum(allocated) FILTER (WHERE type_expense = 'Общие расходы') AS general
    FROM costs GROUP BY transfer_id),
carried AS (
    SELECT l.transfer_id, count(*) AS goods, sum(""" + _USABLE + """) AS weight
    FROM doc_link_goods_transfers l LEFT JOIN ref_goods g ON g.id = l.goods_id GROUP BY l.transfer_id)
SELECT h.id AS transfer_id, h.date, h.route_id, h.transport_id, coalesce(direct, 0) AS direct, coalesce(warehouse, 0) AS warehouse,
       coalesce(general, 0) AS general, coalesce(direct, 0) + coalesce(warehouse, 0) + coalesce(general, 0) AS total,
       coalesce(c.goods, 0) AS goods, coalesce(c.weight, 0) AS weight
FROM headers h LEFT JOIN sums s ON s.transfer_id = h.id LEFT JOIN carried c ON c.transfer_id = h.id"""

# White space of every Unicode kind.
_SPACES = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) || " + " || ".join(
    f"chr({code})" for code in range(8192, 8203)
)

MISSPELLED_LOADINGS_SQL = f"""
WITH headers AS (SELECT * FROM doc_transfers QUALIFY row_number() OVER (PARTITION BY id ORDER BY date DESC) = 1),
named AS (
    SELECT h.id, h.date, h.type_transfer, co.name AS out_country, ci.name AS in_country,
           lower(trim(h.type_transfer, {_SPACES})) AS kind, lower(trim(co.name, {_SPACES})) AS origin, lower(trim(ci.name, {_SPACES})) AS target
    FROM headers h
    JOIN ref_warehouses wo ON wo.id = h.out_warehouse_id JOIN ref_countries co ON co.id = wo.country_id
    JOIN ref_warehouses wi ON wi.id = h.in_warehouse_id JOIN ref_countries ci ON ci.id = wi.country_id),
chosen AS (
    SELECT *, coalesce(type_transfer = 'Погрузка в машину' AND out_country = 'КИТАЙ' AND in_country <> 'КИТАЙ', false) AS exact,
           coalesce(kind = 'погрузка в машину' AND origin = 'китай' AND target <> 'китай', false) AS plain
    FROM named)
SELECT c.id AS transfer_id, CAST(date_trunc('month', c.date) AS DATE) AS month,
       CASE WHEN exact THEN 'wrongly_included' ELSE 'missed' END AS effect, type_transfer, out_country, in_country,
       count(*) AS goods, CAST(sum(g.amount) AS DECIMAL(28,4)) AS value
FROM chosen c JOIN doc_link_goods_transfers l ON l.transfer_id = c.id JOIN ref_goods g ON g.id = l.goods_id AND g.amount IS NOT NULL
WHERE exact <> plain GROUP BY ALL"""
