"""Independent SQL statements of the allocation queries, for DuckDB over the stored tables.

Tests run these with every stored table registered as a view under its own
name and compare the results with the Spark queries of
:mod:`costweave.plans.allocation_jobs`. Money is handled in whole units of
0.0001 as HUGEINT so that rounding is exact, as in the Spark plans.
"""

from __future__ import annotations

# Expense lines of the three registers (one row per line), all dates.
_LINES = """
lines AS (
    SELECT 'Прямые расходы' AS type_expense, registrar_id, cost_category_id, goods_doc_id, date,
           CASE WHEN count(amount) = count(*) THEN CAST(sum(amount) AS DECIMAL(18,4)) END AS amount,
           CAST(count(*) AS INTEGER) AS rows, CAST(NULL AS VARCHAR) AS department_id
    FROM reg_direct_expenses GROUP BY registrar_id, cost_category_id, goods_doc_id, date
    UNION ALL
    SELECT 'Складские расходы', registrar_id, cost_category_id, NULL, date,
           CASE WHEN count(amount) = count(*) THEN CAST(sum(amount) AS DECIMAL(18,4)) END,
           CAST(count(*) AS INTEGER), max(department_id)
    FROM reg_warehouse_expenses GROUP BY registrar_id, cost_category_id, date
    UNION ALL
    SELECT 'Общие расходы', registrar_id, cost_category_id, NULL, date,
           CASE WHEN count(amount) = count(*) THEN CAST(sum(amount) AS DECIMAL(18,4)) END,
           CAST(count(*) AS INTEGER), NULL
    FROM reg_general_expenses GROUP BY registrar_id, cost_category_id, date
),
headers AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC) AS rn,
               CAST(count(*) OVER (PARTITION BY id) AS INTEGER) AS headers
        FROM doc_transfers) WHERE rn = 1
),
valued AS (SELECT id AS goods_id, amount AS weight FROM ref_goods WHERE amount IS NOT NULL),
direct_pool AS (
    SELECT l.transfer_id, l.goods_id, v.weight, w.department_id
    FROM doc_link_goods_transfers l
    JOIN valued v ON v.goods_id = l.goods_id
    JOIN headers h ON h.id = l.transfer_id
    JOIN ref_warehouses w ON w.id = h.out_warehouse_id
),
wh_pool AS (
    SELECT w.department_id, CAST(date_trunc('month', g.date) AS DATE) AS month, g.registrar_id, g.date,
           g.goods_id, g.registrar_type, v.weight
    FROM reg_goods_location g
    JOIN ref_warehouses w ON w.id = g.sender_warehouse_id
    JOIN valued v ON v.goods_id = g.goods_id
    WHERE g.goods_status = 2
      AND w.department_id IN (SELECT id FROM ref_departments)
      AND g.registrar_id IN (SELECT id FROM doc_transfers)
),
gen_pool AS (
    SELECT CAST(date_trunc('month', h.date) AS DATE) AS month, h.id AS transfer_id, l.goods_id, v.weight,
           wo.department_id
    FROM headers h
    JOIN ref_warehouses wo ON wo.id = h.out_warehouse_id
    JOIN ref_countries co ON co.id = wo.country_id
    JOIN ref_warehouses wi ON wi.id = h.in_warehouse_id
    JOIN ref_countries ci ON ci.id = wi.country_id
    JOIN doc_link_goods_transfers l ON l.transfer_id = h.id
    JOIN valued v ON v.goods_id = l.goods_id
    WHERE h.type_transfer = 'Погрузка в машину' AND co.name = 'КИТАЙ' AND ci.name <> 'КИТАЙ'
)"""

# Line status and pairs of the three rules; {basis} picks the warehouse/general denominator.
_RULES = """,
lm AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM lines),
d_stats AS (
    SELECT transfer_id, count(*) AS pool_rows, sum(weight) AS pool_weight,
           count(*) FILTER (WHERE department_id IS NULL) AS null_depts
    FROM direct_pool GROUP BY transfer_id),
w_stats AS (
    SELECT department_id, month, count(*) AS pool_rows, sum(weight) AS pool_weight, 0 AS null_depts
    FROM wh_pool GROUP BY department_id, month),
g_stats AS (
    SELECT month, count(*) AS pool_rows, sum(weight) AS pool_weight,
           count(*) FILTER (WHERE department_id IS NULL) AS null_depts
    FROM gen_pool GROUP BY month),
line_pool AS (
    SELECT lm.*, coalesce(s.pool_rows, 0) AS pool_rows, s.pool_weight, coalesce(s.null_depts, 0) AS null_depts
    FROM lm LEFT JOIN d_stats s ON s.transfer_id = lm.goods_doc_id WHERE lm.type_expense = 'Прямые расходы'
    UNION ALL
    SELECT lm.*, coalesce(s.pool_rows, 0), s.pool_weight, coalesce(s.null_depts, 0)
    FROM lm LEFT JOIN w_stats s ON s.department_id = lm.department_id AND s.month = lm.month
    WHERE lm.type_expense = 'Складские расходы'
    UNION ALL
    SELECT lm.*, coalesce(s.pool_rows, 0), s.pool_weight, coalesce(s.null_depts, 0)
    FROM lm LEFT JOIN g_stats s ON s.month = lm.month WHERE lm.type_expense = 'Общие расходы'
),
line_total AS (
    SELECT *, CASE WHEN type_expense = 'Прямые расходы' OR '{basis}' = 'line' THEN pool_weight
                   ELSE sum(coalesce(pool_weight, 0)) OVER (PARTITION BY type_expense, registrar_id, month) END AS total
    FROM line_pool
),
status AS (
    SELECT *, CASE WHEN amount IS NULL THEN 'null_amount'
                   WHEN pool_rows = 0 THEN 'no_recipients'
                   WHEN total = 0 THEN 'zero_weight'
                   WHEN null_depts > 0 THEN 'null_department' END AS reason
    FROM line_total
),
pairs AS (
    SELECT s.type_expense, s.registrar_id, s.cost_category_id, s.goods_doc_id, s.date, s.amount, s.total,
           p.goods_id, p.weight, p.department_id, NULL AS pool_ref, CAST(NULL AS TIMESTAMP) AS pool_date,
           NULL AS pool_ref_type
    FROM status s JOIN direct_pool p ON p.transfer_id = s.goods_doc_id
    WHERE s.type_expense = 'Прямые расходы' AND s.reason IS NULL
    UNION ALL
    SELECT s.type_expense, s.registrar_id, s.cost_category_id, s.goods_doc_id, s.date, s.amount, s.total,
           p.goods_id, p.weight, s.department_id, p.registrar_id, p.date, p.registrar_type
    FROM status s JOIN wh_pool p ON p.department_id = s.department_id AND p.month = s.month
    WHERE s.type_expense = 'Складские расходы' AND s.reason IS NULL
    UNION ALL
    SELECT s.type_expense, s.registrar_id, s.cost_category_id, s.goods_doc_id, s.date, s.amount, s.total,
           p.goods_id, p.weight, p.department_id, p.transfer_id, NULL, NULL
    FROM status s JOIN gen_pool p ON p.month = s.month
    WHERE s.type_expense = 'Общие расходы' AND s.reason IS NULL
),
units AS (
    SELECT *, CAST(amount * 10000 AS HUGEINT) * CAST(weight * 10000 AS HUGEINT) AS n,
              CAST(total * 10000 AS HUGEINT) * 100 AS d
    FROM pairs
),
shares AS (
    SELECT *, CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END
              * ((2 * abs(n) + abs(d)) // (2 * abs(d))) * 100 AS share_u
    FROM units
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY type_expense, registrar_id, cost_category_id, goods_doc_id, date
                           ORDER BY CASE WHEN (amount < 0) <> (total < 0) THEN -weight ELSE weight END DESC,
                                    goods_id, pool_ref NULLS FIRST, pool_date NULLS FIRST,
                                    pool_ref_type NULLS FIRST) AS rnk,
        count(*) OVER (PARTITION BY type_expense, registrar_id, cost_category_id, goods_doc_id, date) AS cnt,
        CAST(amount * 10000 AS HUGEINT)
          - sum(share_u) OVER (PARTITION BY type_expense, registrar_id, cost_category_id, goods_doc_id, date) AS r
    FROM shares
),
corrected AS (
    SELECT *, share_u + CASE WHEN r >= 0 THEN 1 ELSE -1 END * (
                  (abs(r) // 100 // cnt) * 100
                  + CASE WHEN rnk <= (abs(r) // 100) % cnt THEN 100 ELSE 0 END
                  + CASE WHEN rnk = 1 THEN abs(r) % 100 ELSE 0 END) AS final_u
    FROM ranked
),
alloc AS (
    SELECT *, CAST(CAST(final_u AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS allocated FROM corrected
),
mart AS (
    SELECT type_expense, registrar_id, goods_id, cost_category_id, department_id, date,
           CAST(sum(allocated) AS DECIMAL(18,4)) AS amount, CAST(count(*) AS INTEGER) AS pool_rows
    FROM alloc GROUP BY type_expense, registrar_id, goods_id, cost_category_id, department_id, date
)"""

_BASE_REGISTRAR = "WITH " + _LINES + _RULES.replace("{basis}", "registrar")
_BASE_LINE = "WITH " + _LINES + _RULES.replace("{basis}", "line")

#: Common tables up to ``alloc``, the amounts per expense line and pool row; a statement may follow.
ALLOCATED_ROWS_SQL = _BASE_REGISTRAR

EXPENSE_TOTALS_SQL = (
    "WITH " + _LINES + "\nSELECT type_expense, registrar_id, cost_category_id, goods_doc_id, date, amount, rows "
    "FROM lines"
)

DIRECT_POOL_SQL = (
    "WITH " + _LINES + """
SELECT l.registrar_id, l.cost_category_id, l.goods_doc_id, l.date, p.goods_id, p.weight, p.department_id
FROM lines l JOIN direct_pool p ON p.transfer_id = l.goods_doc_id WHERE l.type_expense = 'Прямые расходы'"""
)

WAREHOUSE_POOL_SQL = "WITH " + _LINES + "\nSELECT * FROM wh_pool"

GENERAL_POOL_SQL = "WITH " + _LINES + "\nSELECT * FROM gen_pool"

_DIRECT_SHARES = "WITH " + _LINES + """,
dp AS (
    SELECT l.registrar_id, l.cost_category_id, l.goods_doc_id, l.date, l.amount, p.goods_id, p.weight,
           CAST(sum(p.weight) OVER (PARTITION BY l.registrar_id, l.cost_category_id, l.goods_doc_id, l.date)
                AS DECIMAL(38,4)) AS total
    FROM lines l JOIN direct_pool p ON p.transfer_id = l.goods_doc_id WHERE l.type_expense = 'Прямые расходы'
),
du AS (
    SELECT *, CAST(amount * 10000 AS HUGEINT) * CAST(weight * 10000 AS HUGEINT) AS n,
              CAST(total * 10000 AS HUGEINT) * 100 AS d FROM dp
),
ds AS (
    SELECT *, CASE WHEN d = 0 OR n IS NULL THEN NULL ELSE CAST(CAST(
                  CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END * ((2 * abs(n) + abs(d)) // (2 * abs(d)))
              AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,4)) END AS share
    FROM du
)"""

DIRECT_SHARES_SQL = _DIRECT_SHARES + """
SELECT registrar_id, cost_category_id, goods_doc_id, date, goods_id, weight, total, share FROM ds"""

DIRECT_RESIDUAL_SQL = _DIRECT_SHARES + """,
dr AS (
    SELECT *, row_number() OVER (PARTITION BY registrar_id, cost_category_id, goods_doc_id, date
                  ORDER BY CASE WHEN (amount < 0) <> (total < 0) THEN -weight ELSE weight END DESC, goods_id) AS rnk,
              count(*) OVER (PARTITION BY registrar_id, cost_category_id, goods_doc_id, date) AS cnt,
              CAST(amount * 10000 AS HUGEINT) - sum(CAST(share * 10000 AS HUGEINT))
                  OVER (PARTITION BY registrar_id, cost_category_id, goods_doc_id, date) AS r
    FROM ds WHERE share IS NOT NULL
)
SELECT registrar_id, cost_category_id, goods_doc_id, date, goods_id, share, CAST(rnk AS INTEGER) AS rank,
       CAST(CAST(CAST(share * 10000 AS HUGEINT) + CASE WHEN r >= 0 THEN 1 ELSE -1 END * (
            (abs(r) // 100 // cnt) * 100 + CASE WHEN rnk <= (abs(r) // 100) % cnt THEN 100 ELSE 0 END
            + CASE WHEN rnk = 1 THEN abs(r) % 100 ELSE 0 END) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(18,4)) AS amount
FROM dr"""

_ALLOCATED = """
SELECT type_expense, registrar_id, goods_id, cost_category_id, department_id, date, amount FROM mart"""

DIRECT_ALLOCATION_SQL = _BASE_REGISTRAR + _ALLOCATED + " WHERE type_expense = 'Прямые расходы'"
WAREHOUSE_ALLOCATION_SQL = _BASE_REGISTRAR + _ALLOCATED + " WHERE type_expense = 'Складские расходы'"
GENERAL_ALLOCATION_SQL = _BASE_REGISTRAR + _ALLOCATED + " WHERE type_expense = 'Общие расходы'"
WAREHOUSE_LINE_BASIS_SQL = _BASE_LINE + _ALLOCATED + " WHERE type_expense = 'Складские расходы'"
GENERAL_LINE_BASIS_SQL = _BASE_LINE + _ALLOCATED + " WHERE type_expense = 'Общие расходы'"

MART_ROLLUP_SQL = _BASE_REGISTRAR + "\nSELECT * FROM mart"

REJECTED_LINES_SQL = _BASE_REGISTRAR + """
SELECT type_expense, registrar_id, cost_category_id, goods_doc_id, date, amount, reason
FROM status WHERE reason IS NOT NULL"""

UNALLOCATED_BY_REASON_SQL = _BASE_REGISTRAR + """
SELECT month, type_expense, reason, count(*) AS lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,4)) AS amount
FROM status WHERE reason IS NOT NULL GROUP BY month, type_expense, reason"""

RECONCILIATION_SQL = _BASE_REGISTRAR + """,
per_line AS (
    SELECT type_expense, registrar_id, cost_category_id, goods_doc_id, date,
           CAST(sum(allocated) AS DECIMAL(18,4)) AS allocated, count(*) AS recipients
    FROM alloc GROUP BY ALL
)
SELECT s.type_expense, s.registrar_id, s.cost_category_id, s.goods_doc_id, s.date, s.amount AS expense,
       CASE WHEN s.reason IS NULL THEN p.allocated END AS allocated,
       CAST(CASE WHEN s.reason IS NULL THEN p.recipients ELSE 0 END AS BIGINT) AS recipients,
       CASE WHEN s.reason IS NOT NULL THEN 'rejected'
            WHEN p.allocated = s.amount THEN 'balanced' ELSE 'unbalanced' END AS status
FROM status s LEFT JOIN per_line p
  ON p.type_expense = s.type_expense AND p.registrar_id = s.registrar_id
 AND p.cost_category_id = s.cost_category_id AND p.goods_doc_id IS NOT DISTINCT FROM s.goods_doc_id
 AND p.date = s.date"""

# The mart of a recalculation over 2022-01 .. 2025-12: lines dated in those months.
RECALCULATED_MART_SQL = _BASE_REGISTRAR + _ALLOCATED + """
WHERE date >= TIMESTAMP '2022-01-01' AND date < TIMESTAMP '2026-01-01'"""
