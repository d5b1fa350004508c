"""Reference SQL for the named queries, written independently of the DataFrame code.

Each constant is one standalone query over the input tables registered as
views under their own names (``tattoo_tab``, ``ad_campaigns``, ...), in a
portable dialect that DuckDB runs. Tests run both the Spark job and this
SQL on the same tables and compare results row for row, so each constant
states what its query returns without sharing code with it.
"""

from __future__ import annotations

# Day-first date: 1-2 digit day and month, 1-4 digit year, outer spaces allowed.
_DATE_CORE = r"'^\s*(\d{1,2}/\d{1,2}/\d{1,4})\s*$'"
# Signed decimal number after commas are removed.
_AMOUNT_CORE = r"'^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$'"


def _date(x: str) -> str:
    parsed = f"try_strptime(nullif(regexp_extract({x}, {_DATE_CORE}, 1), ''), '%d/%m/%Y')::date"
    return f"(CASE WHEN year({parsed}) >= 1 THEN {parsed} END)"


def _amount(x: str) -> str:
    return (f"CAST(nullif(regexp_extract(replace({x}, ',', ''), {_AMOUNT_CORE}, 1), '') "
            f"AS DOUBLE)")


def _current(tab: str) -> str:
    return (f"SELECT * FROM {tab} QUALIFY row_number() OVER "
            f"(PARTITION BY workbook, row_no ORDER BY extracted_at DESC) = 1")


STAGE_TATTOOS_SQL = f"""
SELECT workbook, row_no, nombre AS client_name, rut AS client_rut, comuna AS client_comuna,
       telefono AS client_phone, ig AS client_instagram, mail AS client_email,
       tatuaje AS tattoo_description, zona AS body_zone, metodo_de_pago AS payment_method,
       lugar_modalidad AS location_type, estilo AS style, tipo_cliente AS client_type,
       canal_adquisicion AS acquisition_channel, notas AS notes,
       {_date('fecha_tattoo')} AS tattoo_date, {_amount('precio')} AS price_clp
FROM ({_current('tattoo_tab')}) cur
WHERE nombre IS NOT NULL AND nombre <> ''
"""

STAGE_ART_SQL = f"""
SELECT workbook, row_no, nombre AS client_name, cuadro AS artwork_description, estilo AS style,
       notas AS notes, {_date('fecha')} AS sale_date, {_amount('precio')} AS price_clp
FROM ({_current('art_tab')}) cur
WHERE nombre IS NOT NULL AND nombre <> ''
"""

STAGE_MAKEUP_SQL = f"""
SELECT workbook, row_no, nombre AS client_name, lugar AS location, estilo AS style,
       notas AS notes, {_date('fecha')} AS booking_date, {_amount('precio')} AS price_clp
FROM ({_current('makeup_tab')}) cur
WHERE nombre IS NOT NULL AND nombre <> ''
"""

STAGE_EXPENSES_SQL = f"""
SELECT workbook, row_no, negocio AS business, descripcion AS description, categoria AS category,
       metodo_de_pago AS payment_method, notas AS notes, {_date('fecha')} AS expense_date,
       {_amount('monto')} AS amount_clp
FROM ({_current('expense_tab')}) cur
WHERE fecha IS NOT NULL AND fecha <> ''
"""

STAGE_WITHDRAWALS_SQL = f"""
SELECT workbook, row_no, negocio AS business, concepto AS concept, motivo AS reason,
       metodo AS payment_method, notas AS notes, {_date('fecha')} AS withdrawal_date,
       {_amount('monto')} AS amount_clp
FROM ({_current('withdrawal_tab')}) cur
WHERE fecha IS NOT NULL AND fecha <> ''
"""

SALES_LEDGER_SQL = f"""
SELECT 'tattoo' AS business_line, workbook, row_no, client_name, tattoo_date AS transaction_date,
       tattoo_description AS description, style, location_type AS location, payment_method,
       price_clp, notes
FROM ({STAGE_TATTOOS_SQL}) t
UNION ALL
SELECT 'art', workbook, row_no, client_name, sale_date, artwork_description, style,
       CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), price_clp, notes
FROM ({STAGE_ART_SQL}) a
UNION ALL
SELECT 'makeup', workbook, row_no, client_name, booking_date, CAST(NULL AS VARCHAR), style,
       location, CAST(NULL AS VARCHAR), price_clp, notes
FROM ({STAGE_MAKEUP_SQL}) m
"""

CASHFLOW_LEDGER_SQL = f"""
SELECT 'expense' AS cashflow_type, workbook, row_no, business, expense_date AS transaction_date,
       description, category, payment_method, amount_clp, notes
FROM ({STAGE_EXPENSES_SQL}) e
UNION ALL
SELECT 'withdrawal', workbook, row_no, business, withdrawal_date, concept, reason,
       payment_method, amount_clp, notes
FROM ({STAGE_WITHDRAWALS_SQL}) w
"""

LEDGER_TESTS_SQL = f"""
SELECT 'not_null_stage_tattoos_client_name' AS test_name,
       CAST(count(*) FILTER (WHERE client_name IS NULL) AS BIGINT) AS n_failures
FROM ({STAGE_TATTOOS_SQL}) t
UNION ALL
SELECT 'not_null_sales_ledger_client_name',
       CAST(count(*) FILTER (WHERE client_name IS NULL) AS BIGINT)
FROM ({SALES_LEDGER_SQL}) s
UNION ALL
SELECT 'accepted_values_sales_ledger_business_line',
       CAST(count(*) FILTER (WHERE business_line IS NOT NULL
                             AND business_line NOT IN ('tattoo', 'art', 'makeup')) AS BIGINT)
FROM ({SALES_LEDGER_SQL}) s
UNION ALL
SELECT 'accepted_values_cashflow_ledger_cashflow_type',
       CAST(count(*) FILTER (WHERE cashflow_type IS NOT NULL
                             AND cashflow_type NOT IN ('expense', 'withdrawal')) AS BIGINT)
FROM ({CASHFLOW_LEDGER_SQL}) c
"""
LEDGER_TESTS_SQL = f"SELECT *, n_failures = 0 AS passed FROM ({LEDGER_TESTS_SQL}) x"

FCT_REVENUE_SQL = f"""
SELECT workbook, CAST(date_trunc('month', transaction_date) AS DATE) AS month, business_line,
       CAST(count(*) AS BIGINT) AS n_transactions,
       CAST(count(DISTINCT client_name) AS BIGINT) AS n_clients,
       coalesce(sum(price_clp), 0.0) AS revenue_clp
FROM ({SALES_LEDGER_SQL}) s
GROUP BY ALL
"""

_CLIENT_BASE = f"""
WITH s AS ({SALES_LEDGER_SQL}),
t AS ({STAGE_TATTOOS_SQL}),
base AS (
  SELECT workbook, client_name, min(transaction_date) AS first_visit,
         max(transaction_date) AS last_visit, CAST(count(*) AS BIGINT) AS n_transactions,
         CAST(count(DISTINCT transaction_date) AS BIGINT) AS n_visits,
         CAST(count(DISTINCT business_line) AS BIGINT) AS n_business_lines,
         coalesce(sum(price_clp), 0.0) AS revenue_clp
  FROM s GROUP BY workbook, client_name
),
ch AS (
  SELECT workbook, client_name,
         coalesce(
           arg_min(acquisition_channel, (tattoo_date, acquisition_channel))
             FILTER (WHERE tattoo_date IS NOT NULL AND acquisition_channel <> ''),
           min(acquisition_channel)
             FILTER (WHERE tattoo_date IS NULL AND acquisition_channel <> '')) AS channel,
         coalesce(
           arg_max(client_phone, (tattoo_date, client_phone))
             FILTER (WHERE tattoo_date IS NOT NULL AND client_phone <> ''),
           max(client_phone) FILTER (WHERE tattoo_date IS NULL AND client_phone <> ''))
           AS client_phone,
         coalesce(
           arg_max(client_instagram, (tattoo_date, client_instagram))
             FILTER (WHERE tattoo_date IS NOT NULL AND client_instagram <> ''),
           max(client_instagram) FILTER (WHERE tattoo_date IS NULL AND client_instagram <> ''))
           AS client_instagram,
         coalesce(
           arg_max(client_email, (tattoo_date, client_email))
             FILTER (WHERE tattoo_date IS NOT NULL AND client_email <> ''),
           max(client_email) FILTER (WHERE tattoo_date IS NULL AND client_email <> ''))
           AS client_email
  FROM t GROUP BY workbook, client_name
),
dim AS (
  SELECT b.*, coalesce(ch.channel, 'unknown') AS acquisition_channel,
         ch.client_phone, ch.client_instagram, ch.client_email
  FROM base b LEFT JOIN ch USING (workbook, client_name)
),
seen AS (
  SELECT workbook, client_name, max(transaction_date) AS last_visit,
         CAST(count(DISTINCT transaction_date) AS BIGINT) AS n_visits,
         coalesce(sum(price_clp), 0.0) AS revenue_clp
  FROM s WHERE transaction_date IS NULL OR transaction_date <= DATE '2026-07-31'
  GROUP BY workbook, client_name
),
churn AS (
  SELECT workbook, client_name, last_visit, n_visits, revenue_clp,
         CAST(DATE '2026-07-31' - last_visit AS INTEGER) AS days_since_last_visit,
         CASE WHEN last_visit IS NULL THEN 'unknown'
              WHEN DATE '2026-07-31' - last_visit > 180 THEN 'at_risk'
              ELSE 'active' END AS status
  FROM seen
)
"""

_DIM_COLUMNS = ("workbook, client_name, first_visit, last_visit, n_transactions, n_visits, "
                "n_business_lines, revenue_clp, acquisition_channel, client_phone, "
                "client_instagram, client_email")

DIM_CLIENTS_SQL = f"{_CLIENT_BASE} SELECT {_DIM_COLUMNS} FROM dim"

LOYAL_CLIENTS_SQL = f"{_CLIENT_BASE} SELECT {_DIM_COLUMNS} FROM dim WHERE n_visits >= 5"

CHURN_RISK_SQL = f"{_CLIENT_BASE} SELECT * FROM churn"

CHANNEL_PERFORMANCE_SQL = f"""{_CLIENT_BASE}
SELECT d.workbook, d.acquisition_channel, CAST(count(*) AS BIGINT) AS n_clients,
       CAST(count(*) FILTER (WHERE d.n_visits >= 2) AS BIGINT) AS n_repeat,
       CAST(count(*) FILTER (WHERE d.n_visits >= 5) AS BIGINT) AS n_loyal,
       CAST(count(*) FILTER (WHERE c.status = 'active') AS BIGINT) AS n_active,
       coalesce(sum(d.revenue_clp), 0.0) AS revenue_clp,
       count(*) FILTER (WHERE d.n_visits >= 2) / count(*) AS repeat_rate,
       count(*) FILTER (WHERE c.status = 'active') / count(*) AS retention_rate
FROM dim d LEFT JOIN churn c USING (workbook, client_name)
GROUP BY d.workbook, d.acquisition_channel
"""

AT_RISK_LOYAL_CONTACTS_SQL = f"""{_CLIENT_BASE}
SELECT c.workbook, c.client_name, c.last_visit, c.days_since_last_visit, c.n_visits,
       c.revenue_clp, d.client_phone, d.client_instagram, d.client_email
FROM dim d JOIN churn c USING (workbook, client_name)
WHERE d.n_visits >= 5 AND c.status = 'at_risk'
"""

_PNL_FLOWS = f"""
WITH s AS ({SALES_LEDGER_SQL}), c AS ({CASHFLOW_LEDGER_SQL}),
flows AS (
  SELECT workbook, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         business_line, price_clp AS rev, CAST(NULL AS DOUBLE) AS exp, CAST(NULL AS DOUBLE) AS wd
  FROM s
  UNION ALL
  SELECT c.workbook, CAST(date_trunc('month', c.transaction_date) AS DATE),
         coalesce(m.business_line, 'unallocated'), NULL,
         CASE WHEN c.cashflow_type = 'expense' THEN c.amount_clp END,
         CASE WHEN c.cashflow_type = 'withdrawal' THEN c.amount_clp END
  FROM c LEFT JOIN business_map m ON c.business = m.business
)
"""

_PNL_MEASURES = """
       coalesce(sum(rev), 0.0) AS revenue_clp, coalesce(sum(exp), 0.0) AS expense_clp,
       coalesce(sum(wd), 0.0) AS withdrawal_clp,
       coalesce(sum(rev), 0.0) - coalesce(sum(exp), 0.0) AS net_margin_clp,
       coalesce(sum(rev), 0.0) - coalesce(sum(exp), 0.0) - coalesce(sum(wd), 0.0) AS net_cash_clp,
       CASE WHEN coalesce(sum(rev), 0.0) <> 0
            THEN (coalesce(sum(rev), 0.0) - coalesce(sum(exp), 0.0)) / coalesce(sum(rev), 0.0)
       END AS margin_ratio
"""

MONTHLY_PNL_SQL = f"""{_PNL_FLOWS}
SELECT workbook, month, {_PNL_MEASURES} FROM flows GROUP BY workbook, month
"""

MONTHLY_PNL_BY_LINE_SQL = f"""{_PNL_FLOWS}
SELECT workbook, month, {_PNL_MEASURES}, business_line FROM flows
GROUP BY workbook, month, business_line
"""

SEASONALITY_SQL = f"""
WITH s AS ({SALES_LEDGER_SQL}),
m AS (
  SELECT workbook, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         coalesce(sum(price_clp), 0.0) AS revenue
  FROM s WHERE transaction_date IS NOT NULL GROUP BY ALL
),
b AS (SELECT workbook, min(month) AS lo, max(month) AS hi FROM m GROUP BY workbook),
years AS (
  SELECT workbook, y FROM b,
         range(CAST(year(lo) AS BIGINT), CAST(year(hi) AS BIGINT) + 1) r(y)
  WHERE make_date(CAST(y AS INTEGER), 1, 1) >= lo AND make_date(CAST(y AS INTEGER), 12, 1) <= hi
),
grid AS (
  SELECT workbook, y, mo, make_date(CAST(y AS INTEGER), CAST(mo AS INTEGER), 1) AS month
  FROM years, range(1, 13) r2(mo)
),
filled AS (
  SELECT g.workbook, g.y, g.mo, coalesce(m.revenue, 0.0) AS revenue
  FROM grid g LEFT JOIN m ON g.workbook = m.workbook AND g.month = m.month
),
yt AS (SELECT *, sum(revenue) OVER (PARTITION BY workbook, y) AS yr FROM filled),
idx AS (SELECT *, 12.0 * revenue / yr AS ix FROM yt WHERE yr <> 0)
SELECT workbook, CAST(mo AS INTEGER) AS month_of_year, CAST(count(*) AS BIGINT) AS n_years,
       avg(revenue) AS avg_revenue_clp, avg(ix) AS seasonal_index,
       CASE WHEN min(ix) > 1 THEN 'strong' WHEN max(ix) < 1 THEN 'weak' ELSE 'mixed' END AS label
FROM idx GROUP BY workbook, mo
"""

_CREDITED = f"""
WITH t AS ({STAGE_TATTOOS_SQL}),
cand AS (
  SELECT t.workbook, t.row_no, t.tattoo_date, t.price_clp, c.campaign_id,
         row_number() OVER (PARTITION BY t.workbook, t.row_no
                            ORDER BY c.start_date DESC, c.campaign_id ASC) AS rn
  FROM t JOIN ad_campaigns c
    ON t.workbook = c.workbook AND t.acquisition_channel = c.channel
   AND t.tattoo_date >= c.start_date AND (c.end_date IS NULL OR t.tattoo_date <= c.end_date)
  WHERE t.tattoo_date IS NOT NULL AND t.price_clp IS NOT NULL
),
credited AS (SELECT * FROM cand WHERE rn = 1)
"""

CAMPAIGN_ROAS_SQL = f"""{_CREDITED}
SELECT c.campaign_id, c.workbook, c.spend_clp, coalesce(r.revenue, 0.0) AS revenue_clp,
       CASE WHEN c.spend_clp <> 0 THEN coalesce(r.revenue, 0.0) / c.spend_clp END AS roas,
       CASE WHEN c.spend_clp <> 0 THEN coalesce(r.revenue, 0.0) / c.spend_clp > 1 END
         AS profitable
FROM ad_campaigns c
LEFT JOIN (SELECT campaign_id, sum(price_clp) AS revenue FROM credited GROUP BY 1) r
  USING (campaign_id)
"""

CAMPAIGN_DAILY_ATTRIBUTION_SQL = f"""{_CREDITED}
SELECT campaign_id, tattoo_date AS day, CAST(count(*) AS BIGINT) AS n_sessions,
       sum(price_clp) AS revenue_clp
FROM credited GROUP BY campaign_id, tattoo_date
"""

CAMPAIGN_OVERLAP_CHECK_SQL = """
WITH c AS (
  SELECT campaign_id, workbook, channel, start_date, end_date,
         least(coalesce(end_date, DATE '2026-07-31'), DATE '2026-07-31') AS end_eff
  FROM ad_campaigns
)
SELECT a.campaign_id, b.campaign_id AS other_campaign_id, a.workbook, a.channel,
       CAST(least(a.end_eff, b.end_eff) - greatest(a.start_date, b.start_date) + 1 AS INTEGER)
         AS overlap_days
FROM c a JOIN c b
  ON a.workbook = b.workbook AND a.channel = b.channel AND a.campaign_id < b.campaign_id
WHERE (a.end_date IS NULL OR a.end_date >= a.start_date)
  AND (b.end_date IS NULL OR b.end_date >= b.start_date)
  AND least(a.end_eff, b.end_eff) >= greatest(a.start_date, b.start_date)
UNION ALL
SELECT campaign_id, CAST(NULL AS BIGINT), workbook, channel, 0
FROM c WHERE end_date < start_date
"""

REVENUE_BY_STYLE_SQL = f"""
SELECT workbook, business_line, style, CAST(year(transaction_date) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS n_transactions, coalesce(sum(price_clp), 0.0) AS revenue_clp,
       avg(price_clp) AS avg_price_clp
FROM ({SALES_LEDGER_SQL}) s GROUP BY ALL
"""

EXPENSE_BY_CATEGORY_MONTH_SQL = f"""
WITH g AS (
  SELECT workbook, CAST(date_trunc('month', transaction_date) AS DATE) AS month, category,
         CAST(count(*) AS BIGINT) AS n_rows, coalesce(sum(amount_clp), 0.0) AS amount_clp
  FROM ({CASHFLOW_LEDGER_SQL}) c WHERE cashflow_type = 'expense' GROUP BY ALL
)
SELECT *, CASE WHEN sum(amount_clp) OVER (PARTITION BY workbook, month) <> 0
               THEN amount_clp / sum(amount_clp) OVER (PARTITION BY workbook, month) END AS share
FROM g
"""

WITHDRAWALS_BY_REASON_SQL = f"""
SELECT workbook, CAST(year(transaction_date) AS INTEGER) AS year, category,
       CAST(count(*) AS BIGINT) AS n_rows, coalesce(sum(amount_clp), 0.0) AS amount_clp
FROM ({CASHFLOW_LEDGER_SQL}) c WHERE cashflow_type = 'withdrawal' GROUP BY ALL
"""

PAYMENT_METHOD_MIX_SQL = f"""
WITH g AS (
  SELECT workbook, CAST(date_trunc('month', transaction_date) AS DATE) AS month, payment_method,
         CAST(count(*) AS BIGINT) AS n_transactions, coalesce(sum(price_clp), 0.0) AS revenue_clp
  FROM ({SALES_LEDGER_SQL}) s WHERE business_line = 'tattoo' GROUP BY ALL
)
SELECT *, CASE WHEN sum(revenue_clp) OVER (PARTITION BY workbook, month) <> 0
               THEN revenue_clp / sum(revenue_clp) OVER (PARTITION BY workbook, month) END AS share
FROM g
"""

REVENUE_BY_COMUNA_SQL = f"""
SELECT workbook, client_comuna, CAST(count(*) AS BIGINT) AS n_sessions,
       CAST(count(DISTINCT client_name) AS BIGINT) AS n_clients,
       coalesce(sum(price_clp), 0.0) AS revenue_clp
FROM ({STAGE_TATTOOS_SQL}) t GROUP BY ALL
"""

TOP_CLIENTS_BY_REVENUE_SQL = f"""{_CLIENT_BASE}
SELECT workbook, CAST(rk AS INTEGER) AS rank, client_name, revenue_clp, n_visits FROM (
  SELECT *, row_number() OVER (PARTITION BY workbook ORDER BY revenue_clp DESC, client_name) AS rk
  FROM dim) x
WHERE rk <= 10
"""

CUMULATIVE_CASH_POSITION_SQL = f"""
WITH f AS (
  SELECT workbook, transaction_date AS day, price_clp AS cin, CAST(NULL AS DOUBLE) AS cout
  FROM ({SALES_LEDGER_SQL}) s WHERE transaction_date IS NOT NULL
  UNION ALL
  SELECT workbook, transaction_date, NULL, amount_clp
  FROM ({CASHFLOW_LEDGER_SQL}) c WHERE transaction_date IS NOT NULL
),
d AS (
  SELECT workbook, day, coalesce(sum(cin), 0.0) AS inflow_clp,
         coalesce(sum(cout), 0.0) AS outflow_clp
  FROM f GROUP BY workbook, day
)
SELECT workbook, day, inflow_clp, outflow_clp, inflow_clp - outflow_clp AS net_clp,
       sum(inflow_clp - outflow_clp) OVER (PARTITION BY workbook ORDER BY day
                                           ROWS UNBOUNDED PRECEDING) AS cumulative_net_clp
FROM d
"""

ROLLING_90D_REVENUE_SQL = f"""
WITH s AS (SELECT * FROM ({SALES_LEDGER_SQL}) x WHERE transaction_date IS NOT NULL),
days AS (SELECT DISTINCT workbook, transaction_date AS day FROM s)
SELECT d.workbook, d.day, coalesce(sum(s.price_clp), 0.0) AS revenue_90d,
       CAST(count(DISTINCT s.client_name) AS BIGINT) AS n_clients_90d
FROM days d JOIN s ON s.workbook = d.workbook
  AND s.transaction_date BETWEEN d.day - INTERVAL 89 DAY AND d.day
GROUP BY d.workbook, d.day
"""

YEAR_OVER_YEAR_REVENUE_SQL = f"""
WITH m AS (
  SELECT workbook, business_line, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         coalesce(sum(price_clp), 0.0) AS rev
  FROM ({SALES_LEDGER_SQL}) s WHERE transaction_date IS NOT NULL GROUP BY ALL
),
p AS (SELECT workbook, business_line, CAST(month + INTERVAL 1 YEAR AS DATE) AS month, rev AS prev
      FROM m)
SELECT coalesce(m.workbook, p.workbook) AS workbook,
       coalesce(m.business_line, p.business_line) AS business_line,
       coalesce(m.month, p.month) AS month, coalesce(m.rev, 0.0) AS revenue_clp,
       coalesce(p.prev, 0.0) AS prev_year_revenue_clp,
       CASE WHEN coalesce(p.prev, 0.0) <> 0 THEN (coalesce(m.rev, 0.0) - p.prev) / p.prev END
         AS yoy_growth
FROM m FULL JOIN p ON m.workbook = p.workbook AND m.business_line = p.business_line
  AND m.month = p.month
"""

TENANT_OVERVIEW_SQL = f"""
WITH s AS ({SALES_LEDGER_SQL}), c AS ({CASHFLOW_LEDGER_SQL}),
sa AS (
  SELECT workbook, min(transaction_date) AS lo, max(transaction_date) AS hi,
         count(*) AS n_sales, count(DISTINCT client_name) AS n_clients,
         count(DISTINCT business_line) AS n_lines, coalesce(sum(price_clp), 0.0) AS rev
  FROM s GROUP BY workbook
),
ca AS (
  SELECT workbook, min(transaction_date) AS lo, max(transaction_date) AS hi,
         coalesce(sum(amount_clp) FILTER (WHERE cashflow_type = 'expense'), 0.0) AS exp,
         coalesce(sum(amount_clp) FILTER (WHERE cashflow_type = 'withdrawal'), 0.0) AS wd
  FROM c GROUP BY workbook
)
SELECT coalesce(sa.workbook, ca.workbook) AS workbook,
       CASE WHEN sa.lo IS NULL THEN ca.lo WHEN ca.lo IS NULL THEN sa.lo
            ELSE least(sa.lo, ca.lo) END AS first_date,
       CASE WHEN sa.hi IS NULL THEN ca.hi WHEN ca.hi IS NULL THEN sa.hi
            ELSE greatest(sa.hi, ca.hi) END AS last_date,
       CAST(coalesce(sa.n_sales, 0) AS BIGINT) AS n_sales,
       CAST(coalesce(sa.n_clients, 0) AS BIGINT) AS n_clients,
       CAST(coalesce(sa.n_lines, 0) AS BIGINT) AS n_lines,
       coalesce(sa.rev, 0.0) AS revenue_clp, coalesce(ca.exp, 0.0) AS expense_clp,
       coalesce(ca.wd, 0.0) AS withdrawal_clp
FROM sa FULL JOIN ca ON sa.workbook = ca.workbook
"""

DUPLICATE_SESSION_FINDER_SQL = f"""
SELECT workbook, business_line, client_name, transaction_date, price_clp, description,
       CAST(count(*) AS BIGINT) AS n_rows, list_sort(list(row_no)) AS row_nos
FROM ({SALES_LEDGER_SQL}) s
GROUP BY workbook, business_line, client_name, transaction_date, price_clp, description
HAVING count(*) >= 2
"""

LATE_ENTRY_REPORT_SQL = f"""
WITH firsts AS (
  SELECT 'tattoo' AS business_line, workbook, row_no, min(extracted_at) AS f
  FROM tattoo_tab GROUP BY ALL
  UNION ALL SELECT 'art', workbook, row_no, min(extracted_at) FROM art_tab GROUP BY ALL
  UNION ALL SELECT 'makeup', workbook, row_no, min(extracted_at) FROM makeup_tab GROUP BY ALL
),
j AS (
  SELECT s.workbook, s.business_line, s.transaction_date,
         CAST(CAST(timezone('UTC', f.f) AS DATE) - s.transaction_date AS INTEGER) AS delay
  FROM ({SALES_LEDGER_SQL}) s JOIN firsts f USING (business_line, workbook, row_no)
  WHERE s.transaction_date IS NOT NULL
)
SELECT workbook, business_line, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE delay > 30) AS BIGINT)
         AS n_late, max(delay) AS max_delay_days
FROM j GROUP BY ALL
"""

CLIENT_COHORT_RETENTION_SQL = f"""
WITH m AS (
  SELECT DISTINCT workbook, client_name,
         CAST(date_trunc('month', transaction_date) AS DATE) AS month
  FROM ({SALES_LEDGER_SQL}) s WHERE transaction_date IS NOT NULL
),
c AS (SELECT workbook, client_name, min(month) AS cohort_month FROM m GROUP BY ALL),
sz AS (SELECT workbook, cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL),
a AS (
  SELECT m.workbook, c.cohort_month,
         CAST(datediff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
         count(*) AS n_active
  FROM m JOIN c USING (workbook, client_name) GROUP BY ALL
)
SELECT a.workbook, a.cohort_month, a.months_since, CAST(sz.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.n_active AS BIGINT) AS n_active, a.n_active / sz.cohort_size AS retention
FROM a JOIN sz USING (workbook, cohort_month)
"""

RFM_SCORES_SQL = f"""{_CLIENT_BASE},
c AS (SELECT * FROM churn WHERE last_visit IS NOT NULL),
w AS (
  SELECT a.workbook, a.client_name,
         count(*) FILTER (WHERE b.days_since_last_visit > a.days_since_last_visit) AS wr,
         count(*) FILTER (WHERE b.n_visits < a.n_visits) AS wf,
         count(*) FILTER (WHERE b.revenue_clp < a.revenue_clp) AS wm,
         count(*) AS n
  FROM c a JOIN c b ON a.workbook = b.workbook GROUP BY a.workbook, a.client_name
)
SELECT workbook, client_name, CAST(1 + floor(5 * wr / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * wf / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * wm / n) AS INTEGER) AS m_score,
       CAST(100 * (1 + floor(5 * wr / n)) + 10 * (1 + floor(5 * wf / n))
            + (1 + floor(5 * wm / n)) AS INTEGER) AS rfm
FROM w
"""

PRICE_OUTLIER_SESSIONS_SQL = f"""
WITH t AS (SELECT * FROM ({STAGE_TATTOOS_SQL}) x WHERE price_clp IS NOT NULL),
m AS (SELECT workbook, style, median(price_clp) AS med FROM t GROUP BY ALL HAVING count(*) >= 10)
SELECT t.workbook, t.row_no, t.style, t.price_clp, m.med AS style_median_clp
FROM t JOIN m USING (workbook, style)
WHERE t.price_clp > 3 * m.med OR t.price_clp < m.med / 3
"""

INVALID_RUT_REPORT_SQL = f"""
WITH t AS (
  SELECT workbook, client_rut, client_name,
         upper(regexp_replace(client_rut, '[.\\-\\s]', '', 'g')) AS n
  FROM ({STAGE_TATTOOS_SQL}) x WHERE client_rut <> ''
),
v AS (
  SELECT *, CASE WHEN regexp_full_match(n, '\\d{{7,8}}[0-9K]') THEN (
      SELECT CASE 11 - (sum(CAST(substr(reverse(left(n, length(n) - 1)), i, 1) AS INTEGER)
                             * (2 + (i - 1) % 6)) % 11)
               WHEN 11 THEN '0' WHEN 10 THEN 'K'
               ELSE CAST(11 - (sum(CAST(substr(reverse(left(n, length(n) - 1)), i, 1) AS INTEGER)
                                   * (2 + (i - 1) % 6)) % 11) AS VARCHAR) END
      FROM range(1, length(n)) r(i)) = right(n, 1) ELSE false END AS ok
  FROM t
)
SELECT workbook, client_rut, CAST(count(*) AS BIGINT) AS n_rows,
       list_sort(list(DISTINCT client_name)) AS client_names
FROM v WHERE NOT ok GROUP BY workbook, client_rut
"""

CLIENT_PHONE_HISTORY_SQL = f"""
WITH r AS (
  SELECT DISTINCT workbook, client_name, tattoo_date AS d, client_phone
  FROM ({STAGE_TATTOOS_SQL}) x WHERE tattoo_date IS NOT NULL AND client_phone <> ''
),
s AS (
  SELECT *, lag(client_phone) OVER (PARTITION BY workbook, client_name
                                    ORDER BY d, client_phone) AS prev
  FROM r
),
st AS (SELECT * FROM s WHERE prev IS NULL OR prev <> client_phone)
SELECT workbook, client_name, d AS valid_from, client_phone,
       lead(d) OVER (PARTITION BY workbook, client_name ORDER BY d, client_phone) AS valid_to,
       lead(d) OVER (PARTITION BY workbook, client_name ORDER BY d, client_phone) IS NULL
         AS is_current
FROM st
"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH m AS (
  SELECT workbook, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         coalesce(sum(price_clp), 0.0) AS rev
  FROM ({SALES_LEDGER_SQL}) s WHERE transaction_date IS NOT NULL GROUP BY ALL
),
b AS (SELECT workbook, min(month) AS lo, max(month) AS hi FROM m GROUP BY workbook),
g AS (
  SELECT workbook, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM b
),
f AS (
  SELECT g.workbook, g.month, coalesce(m.rev, 0.0) AS revenue_clp
  FROM g LEFT JOIN m USING (workbook, month)
),
l AS (
  SELECT *, lag(revenue_clp) OVER (PARTITION BY workbook ORDER BY month) AS prev_revenue_clp
  FROM f
)
SELECT *, CASE WHEN prev_revenue_clp <> 0
               THEN (revenue_clp - prev_revenue_clp) / prev_revenue_clp END AS growth
FROM l
"""

# Whitespace as Python's str.isspace() sees it, in RE2 syntax.
_WS_CLASS = (r"[\s\x{0B}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
             r"\x{202f}\x{205f}\x{3000}]")

SHEET_CATALOG_SQL = """
SELECT workbook, sheet, CAST(max(row_no) AS BIGINT) AS n_rows,
       CAST(coalesce(max(len(cells)), 0) AS INTEGER) AS n_cols
FROM sheet_grid GROUP BY workbook, sheet
"""

SHEET_SLUGS_SQL = f"""
WITH n AS (SELECT DISTINCT sheet FROM (SELECT sheet FROM sheet_grid UNION ALL
                                       SELECT sheet FROM sheet_configs) u),
s AS (
  SELECT sheet,
         replace(trim(regexp_replace(lower(regexp_replace(sheet,
             '[^\\p{{L}}\\p{{N}}{_WS_CLASS[1:-1]}]', '', 'g')), '{_WS_CLASS}+', ' ', 'g')),
             ' ', '_') AS slug
  FROM n
)
SELECT sheet, slug, slug = '' OR count(*) OVER (PARTITION BY slug) > 1 AS collides FROM s
"""

_GRID_TABS = """
WITH wb AS (SELECT DISTINCT workbook FROM sheet_grid),
pairs AS (SELECT wb.workbook, c.sheet, c.header_row, c.required FROM wb, sheet_configs c),
st AS (SELECT workbook, sheet, max(row_no) AS last_row FROM sheet_grid GROUP BY ALL),
hd AS (
  SELECT g.workbook, g.sheet, g.cells AS header
  FROM sheet_grid g JOIN sheet_configs c ON g.sheet = c.sheet AND g.row_no = c.header_row
),
t AS (
  SELECT p.*, st.last_row, coalesce(hd.header, CAST([] AS VARCHAR[])) AS header
  FROM pairs p LEFT JOIN st USING (workbook, sheet) LEFT JOIN hd USING (workbook, sheet)
)
"""

HEADER_DRIFT_REPORT_SQL = f"""{_GRID_TABS}
SELECT workbook, sheet, coalesce(last_row >= header_row, false) AS present,
       CASE WHEN last_row >= header_row THEN
         list_sort(list_distinct(list_filter(required, lambda x: NOT list_contains(header, x)))) END
         AS missing_headers,
       CASE WHEN last_row >= header_row THEN
         list_sort(list_distinct(list_filter(header, lambda x: NOT list_contains(required, x)))) END
         AS extra_headers,
       CASE WHEN last_row >= header_row THEN
         list_sort(list_distinct(list_filter(header,
             lambda x: len(list_filter(header, lambda y: y = x)) > 1))) END AS duplicate_headers
FROM t
"""

# The audit without its free-worded error column.
LAND_SHEET_EXPORTS_STATUS_SQL = f"""{_GRID_TABS},
v AS (
  SELECT *, CASE
      WHEN last_row IS NULL THEN 'absent'
      WHEN header_row > last_row THEN 'short'
      WHEN len(list_filter(required, lambda x: NOT list_contains(header, x))) > 0 THEN 'missing'
      WHEN len(list_distinct(list_transform(header, lambda h: lower(h)))) < len(header) THEN 'dup'
    END AS why
  FROM t
),
d AS (
  SELECT g.workbook, g.sheet, count(*) AS n
  FROM sheet_grid g JOIN sheet_configs c ON g.sheet = c.sheet
  WHERE g.row_no > c.header_row
    AND len(list_filter(g.cells, lambda x: regexp_matches(x, '[^{_WS_CLASS[1:-1]}]'))) > 0
  GROUP BY ALL
)
SELECT v.workbook, v.sheet, CASE WHEN why IS NULL THEN 'success' ELSE 'failed' END AS status,
       CASE WHEN why IS NULL THEN CAST(coalesce(d.n, 0) AS BIGINT) END AS n_rows
FROM v LEFT JOIN d USING (workbook, sheet)
"""

REPAIR_SHEET_EXPORTS_SQL = f"""
WITH audit AS ({LAND_SHEET_EXPORTS_STATUS_SQL}),
g AS (
  SELECT workbook, sheet AS tab, row_no,
         list_transform(cells, lambda x: lower(trim(regexp_replace(x, '{_WS_CLASS}+', ' ', 'g')))) AS plain,
         len(list_filter(cells, lambda x: regexp_matches(x, '[^{_WS_CLASS[1:-1]}]'))) > 0 AS filled
  FROM sheet_grid
),
c AS (
  SELECT sheet, header_row,
         list_transform(required, lambda x: lower(trim(regexp_replace(x, '{_WS_CLASS}+', ' ', 'g')))) AS wanted
  FROM sheet_configs
),
fit AS (
  SELECT g.workbook, c.sheet, g.tab, min(g.row_no) AS header_row
  FROM g, c
  WHERE len(list_filter(c.wanted, lambda h: len(list_filter(g.plain, lambda x: x = h)) <> 1)) = 0
  GROUP BY ALL
),
source AS (
  SELECT *, count(*) OVER (PARTITION BY workbook, sheet) AS n,
         bool_or(tab = sheet) OVER (PARTITION BY workbook, sheet) AS named
  FROM fit
),
chosen AS (
  SELECT s.workbook, s.sheet, s.tab, s.header_row,
         (SELECT count(*) FROM g WHERE g.workbook = s.workbook AND g.tab = s.tab
            AND g.row_no > s.header_row AND g.filled) AS n_rows
  FROM source s WHERE CASE WHEN named THEN tab = sheet ELSE n = 1 END
)
SELECT a.workbook, a.sheet,
       CASE WHEN a.status = 'success' THEN 'sound' WHEN s.tab IS NULL THEN 'failed' ELSE 'repaired' END AS status,
       CASE WHEN a.status = 'success' THEN a.sheet ELSE s.tab END AS source_sheet,
       CASE WHEN a.status = 'success' THEN c.header_row ELSE s.header_row END AS header_row,
       CASE WHEN a.status = 'success' THEN a.n_rows ELSE CAST(s.n_rows AS BIGINT) END AS n_rows
FROM audit a JOIN c USING (sheet) LEFT JOIN chosen s USING (workbook, sheet)
"""

# Landed tabs: (key cell, date cell, amount cell, every text cell in order).
_TABS = {
    "tattoo_tab": ("nombre", "fecha_tattoo", "precio",
                   ["nombre", "rut", "comuna", "telefono", "ig", "mail", "tatuaje", "zona",
                    "fecha_tattoo", "precio", "sena", "metodo_de_pago", "lugar_modalidad",
                    "estilo", "tipo_cliente", "canal_adquisicion", "notas"]),
    "art_tab": ("nombre", "fecha", "precio",
                ["nombre", "fecha", "cuadro", "precio", "estilo", "notas"]),
    "makeup_tab": ("nombre", "fecha", "precio",
                   ["nombre", "fecha", "precio", "lugar", "estilo", "notas"]),
    "expense_tab": ("fecha", "fecha", "monto",
                    ["fecha", "negocio", "descripcion", "categoria", "monto", "metodo_de_pago",
                     "notas"]),
    "withdrawal_tab": ("fecha", "fecha", "monto",
                       ["fecha", "negocio", "concepto", "monto", "motivo", "metodo", "notas"]),
}


def _blank(cells: list[str], prefix: str = "") -> str:
    return "(" + " AND ".join(f"{prefix}{c} = ''" for c in cells) + ")"


def _union(per_tab) -> str:
    return "\nUNION ALL\n".join(per_tab(t, *spec) for t, spec in _TABS.items())


def _current_sheet_rows(t, key, date, amount, cells):
    return f"""
SELECT '{t}' AS tab, workbook, row_no, CAST(count(*) AS BIGINT) AS n_deliveries,
       CAST(count(DISTINCT extracted_at) AS BIGINT) AS n_versions,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS current_extracted_at,
       arg_max({_blank(cells)}, extracted_at) AS is_cleared
FROM {t} GROUP BY workbook, row_no"""


CURRENT_SHEET_ROWS_SQL = _union(_current_sheet_rows)


def _raw_quality(t, key, date, amount, cells):
    return f"""
SELECT * FROM (
  SELECT '{t}' AS tab, workbook, CAST(count(*) AS BIGINT) AS n_raw,
         CAST(count(*) FILTER (WHERE {key} = '') AS BIGINT) AS n_dropped_key,
         CAST(count(*) FILTER (WHERE {key} <> '' AND {date} <> '' AND {_date(date)} IS NULL)
              AS BIGINT) AS n_bad_date,
         CAST(count(*) FILTER (WHERE {key} <> '' AND replace({amount}, ',', '') <> ''
              AND NOT regexp_matches(replace({amount}, ',', ''), {_AMOUNT_CORE})) AS BIGINT)
           AS n_bad_amount,
         CAST(count(*) FILTER (WHERE {key} <> ''
              AND regexp_matches({amount}, '^\\s*\\d{{1,3}}(\\.\\d{{3}})+\\s*$')) AS BIGINT)
           AS n_dotted_amount
  FROM ({_current(t)}) c GROUP BY workbook
) q JOIN (
  SELECT workbook, CAST(count(*) - count(DISTINCT (row_no, extracted_at)) AS BIGINT)
           AS n_repeats
  FROM {t} GROUP BY workbook
) r USING (workbook)"""


RAW_QUALITY_REPORT_SQL = _union(_raw_quality)


def _freshness(t, key, date, amount, cells):
    return f"""
SELECT '{t}' AS tab, workbook, min(extracted_at) AS first_extracted_at,
       max(extracted_at) AS last_extracted_at,
       CAST(count(DISTINCT extracted_at) AS BIGINT) AS n_runs,
       CAST(count(DISTINCT row_no) FILTER (WHERE is_last) AS BIGINT) AS n_changed_last,
       CAST(DATE '2026-07-31' - CAST(timezone('UTC', max(extracted_at)) AS DATE) AS INTEGER)
         AS days_since_last
FROM (SELECT *, extracted_at = max(extracted_at) OVER (PARTITION BY workbook) AS is_last
      FROM {t}) x
GROUP BY workbook"""


EXTRACT_FRESHNESS_SQL = _union(_freshness)


def _versions(t, cells):
    prev = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in cells)
    return f"""
SELECT *, lag(extracted_at) OVER w AS p_at, {prev}
FROM (SELECT DISTINCT workbook, row_no, extracted_at, {", ".join(cells)} FROM {t}) d
WINDOW w AS (PARTITION BY workbook, row_no ORDER BY extracted_at)"""


def _changed_list(cells):
    items = ", ".join(f"CASE WHEN {c} <> p_{c} THEN '{c}' END" for c in cells)
    return f"list_sort(list_filter([{items}], lambda x: x IS NOT NULL))"


def _edit_audit(t, key, date, amount, cells):
    return f"""
SELECT '{t}' AS tab, workbook, row_no, extracted_at, {_changed_list(cells)} AS changed_columns,
       {_blank(cells)} AS is_cleared
FROM ({_versions(t, cells)}) v WHERE p_at IS NOT NULL"""


SHEET_EDIT_AUDIT_SQL = _union(_edit_audit)


def _extract_stats(t, key, date, amount, cells):
    return f"""
SELECT '{t}' AS tab, d.workbook, d.extracted_at, d.n_deliveries, d.n_repeats, k.n_new,
       k.n_edited, k.n_cleared
FROM (
  SELECT workbook, extracted_at, CAST(count(*) AS BIGINT) AS n_deliveries,
         CAST(count(*) - count(DISTINCT row_no) AS BIGINT) AS n_repeats
  FROM {t} GROUP BY ALL
) d JOIN (
  SELECT workbook, extracted_at,
         CAST(count(*) FILTER (WHERE p_at IS NULL) AS BIGINT) AS n_new,
         CAST(count(*) FILTER (WHERE p_at IS NOT NULL AND len({_changed_list(cells)}) > 0
                               AND NOT {_blank(cells)}) AS BIGINT) AS n_edited,
         CAST(count(*) FILTER (WHERE p_at IS NOT NULL AND {_blank(cells)}) AS BIGINT)
           AS n_cleared
  FROM ({_versions(t, cells)}) v GROUP BY ALL
) k USING (workbook, extracted_at)"""


STREAM_EXTRACT_STATS_SQL = _union(_extract_stats)

EXTRACT_STATS_SQL = STREAM_EXTRACT_STATS_SQL


def _snapshot(t, cells, day):
    return f"""
SELECT workbook, row_no, [{", ".join(cells)}] AS t FROM {t}
WHERE CAST(timezone('UTC', extracted_at) AS DATE) <= DATE '{day}'
QUALIFY row_number() OVER (PARTITION BY workbook, row_no ORDER BY extracted_at DESC) = 1
    AND NOT {_blank(cells)}"""


def _snapshot_diff(t, key, date, amount, cells):
    return f"""
SELECT '{t}' AS tab, coalesce(o.workbook, n.workbook) AS workbook,
       coalesce(o.row_no, n.row_no) AS row_no,
       CASE WHEN o.row_no IS NULL THEN 'added' WHEN n.row_no IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM ({_snapshot(t, cells, '2026-06-30')}) o
FULL JOIN ({_snapshot(t, cells, '2026-07-31')}) n USING (workbook, row_no)
WHERE o.row_no IS NULL OR n.row_no IS NULL OR o.t <> n.t"""


SNAPSHOT_DIFF_SQL = _union(_snapshot_diff)


def _snapshot_counts(t, key, date, amount, cells):
    days = ("2026-07-29", "2026-07-30", "2026-07-31")
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS tab, DATE '{d}' AS run_date, workbook, CAST(count(*) AS BIGINT) AS n_rows "
        f"FROM ({_snapshot(t, cells, d)}) s GROUP BY workbook" for d in days)


SNAPSHOT_TABS_DAILY_SQL = _union(_snapshot_counts)

WRITE_PARTITIONED_LEDGERS_SQL = f"""
SELECT *, CAST(year(transaction_date) AS INTEGER) AS year,
       CAST(month(transaction_date) AS INTEGER) AS month
FROM ({SALES_LEDGER_SQL}) s
"""

INCREMENTAL_LEDGER_MERGE_SQL = SALES_LEDGER_SQL

_TATTOO_CELLS = _TABS["tattoo_tab"][3]

MERGE_TATTOO_EXTRACTS_SQL = f"""
SELECT workbook, row_no, extracted_at, {", ".join(_TATTOO_CELLS)}
FROM ({_current('tattoo_tab')}) c
WHERE NOT {_blank(_TATTOO_CELLS)}
"""


def _counts(models: dict[str, str], label: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label}, CAST(count(*) AS BIGINT) AS n_rows FROM ({q}) x"
        for name, q in models.items())


_SERVED = {
    "fct_revenue": FCT_REVENUE_SQL, "dim_clients": DIM_CLIENTS_SQL,
    "monthly_pnl": MONTHLY_PNL_SQL, "loyal_clients": LOYAL_CLIENTS_SQL,
    "churn_risk": CHURN_RISK_SQL, "channel_performance": CHANNEL_PERFORMANCE_SQL,
    "campaign_roas": CAMPAIGN_ROAS_SQL, "seasonality": SEASONALITY_SQL,
}

PUBLISH_SERVING_SQL = (f"SELECT mart, n_rows, '2026-07-31T07:00:00Z' AS run_ts "
                       f"FROM ({_counts(_SERVED, 'mart')}) c")

NIGHTLY_REFRESH_SQL = _counts({
    "stage_tattoos": STAGE_TATTOOS_SQL, "stage_art": STAGE_ART_SQL,
    "stage_makeup": STAGE_MAKEUP_SQL, "stage_expenses": STAGE_EXPENSES_SQL,
    "stage_withdrawals": STAGE_WITHDRAWALS_SQL, "sales_ledger": SALES_LEDGER_SQL,
    "cashflow_ledger": CASHFLOW_LEDGER_SQL, "ledger_tests": LEDGER_TESTS_SQL, **_SERVED,
}, "model")

STREAM_SALES_LEDGER_SQL = SALES_LEDGER_SQL

STREAM_CASHFLOW_LEDGER_SQL = CASHFLOW_LEDGER_SQL

STREAM_MONTHLY_PNL_SQL = MONTHLY_PNL_SQL


def _name_key(x: str) -> str:
    return (f"trim(regexp_replace(lower(strip_accents({x})), '{_WS_CLASS}+', ' ', 'g'), "
            f"' ')")


NORMALIZED_CLIENT_GROUPS_SQL = f"""
WITH n AS (
  SELECT workbook, client_name, CAST(count(*) AS BIGINT) AS n_rows,
         {_name_key('client_name')} AS name_key
  FROM ({SALES_LEDGER_SQL}) s GROUP BY workbook, client_name
)
SELECT workbook, client_name, name_key, n_rows,
       CAST(count(*) OVER (PARTITION BY workbook, name_key) AS BIGINT) AS n_forms
FROM n
"""


def _sorted_keys(expr: str) -> str:
    return (f"coalesce(list_sort(list_distinct(list({expr}) FILTER (WHERE {expr} IS NOT NULL))), "
            f"CAST([] AS VARCHAR[]))")


_PHONE = ("CASE WHEN length(regexp_replace(client_phone, '[^0-9]', '', 'g')) >= 8 "
          "THEN right(regexp_replace(client_phone, '[^0-9]', '', 'g'), 8) END")
_EMAIL = (f"nullif(lower(regexp_replace(client_email, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')),"
          f" '')")
_IG = (f"nullif(regexp_replace(lower(regexp_replace(client_instagram, "
       f"'^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')), '^@', ''), '')")
_RUT = "nullif(upper(regexp_replace(client_rut, '[.\\-\\s]', '', 'g')), '')"

CLIENT_CONTACT_BOOK_SQL = f"""
SELECT workbook, {_name_key('client_name')} AS name_key, CAST(count(*) AS BIGINT) AS n_sessions,
       {_sorted_keys(_PHONE)} AS phones, {_sorted_keys(_EMAIL)} AS emails,
       {_sorted_keys(_IG)} AS instagram, {_sorted_keys(_RUT)} AS ruts
FROM ({STAGE_TATTOOS_SQL}) t
GROUP BY workbook, {_name_key('client_name')}
"""

RECONCILE_MARTS_SQL = f"""
WITH s AS (SELECT workbook, sum(price_clp) AS rev, CAST(count(*) AS DOUBLE) AS n
           FROM ({SALES_LEDGER_SQL}) x GROUP BY workbook),
c AS (SELECT workbook,
             sum(amount_clp) FILTER (WHERE cashflow_type = 'expense') AS exp,
             sum(amount_clp) FILTER (WHERE cashflow_type = 'withdrawal') AS wd
      FROM ({CASHFLOW_LEDGER_SQL}) x GROUP BY workbook),
f AS (SELECT workbook, sum(revenue_clp) AS frev FROM ({FCT_REVENUE_SQL}) x GROUP BY workbook),
p AS (SELECT workbook, sum(revenue_clp) AS prev, sum(expense_clp) AS pexp,
             sum(withdrawal_clp) AS pwd FROM ({MONTHLY_PNL_SQL}) x GROUP BY workbook),
d AS (SELECT workbook, CAST(sum(n_transactions) AS DOUBLE) AS dn
      FROM ({DIM_CLIENTS_SQL}) x GROUP BY workbook),
w AS (SELECT workbook FROM s UNION SELECT workbook FROM c),
v AS (
  SELECT w.workbook, coalesce(s.rev, 0.0) AS l_rev, coalesce(s.n, 0.0) AS l_n,
         coalesce(c.exp, 0.0) AS l_exp, coalesce(c.wd, 0.0) AS l_wd,
         coalesce(f.frev, 0.0) AS m_frev, coalesce(p.prev, 0.0) AS m_prev,
         coalesce(p.pexp, 0.0) AS m_exp, coalesce(p.pwd, 0.0) AS m_wd, coalesce(d.dn, 0.0) AS m_n
  FROM w LEFT JOIN s USING (workbook) LEFT JOIN c USING (workbook) LEFT JOIN f USING (workbook)
  LEFT JOIN p USING (workbook) LEFT JOIN d USING (workbook)
),
l AS (
  SELECT workbook, 'fct_revenue_revenue' AS check_name, l_rev AS ledger_value,
         m_frev AS mart_value FROM v
  UNION ALL SELECT workbook, 'pnl_revenue', l_rev, m_prev FROM v
  UNION ALL SELECT workbook, 'pnl_expense', l_exp, m_exp FROM v
  UNION ALL SELECT workbook, 'pnl_withdrawal', l_wd, m_wd FROM v
  UNION ALL SELECT workbook, 'dim_clients_transactions', l_n, m_n FROM v
)
SELECT *, abs(ledger_value - mart_value)
            <= 1e-9 * greatest(abs(ledger_value), abs(mart_value)) AS matches
FROM l
"""


def _dictionary_of(t, key, date, amount, cells):
    return "\nUNION ALL\n".join(f"""
SELECT '{t}' AS tab, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS n_blank,
       CAST(count(DISTINCT {c}) FILTER (WHERE {c} <> '') AS BIGINT) AS n_distinct,
       CAST(coalesce(max(length({c})), 0) AS INTEGER) AS max_length,
       (SELECT {c} FROM live_{t} WHERE {c} <> '' GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)
         AS top_value,
       CAST(coalesce((SELECT count(*) FROM live_{t} WHERE {c} <> '' GROUP BY {c}
                      ORDER BY count(*) DESC LIMIT 1), 0) AS BIGINT) AS top_count
FROM live_{t}""" for c in cells)


_LIVE_TABS = ", ".join(f"live_{t} AS (SELECT * FROM ({_current(t)}) c WHERE NOT {_blank(spec[3])})"
                       for t, spec in _TABS.items())

DATA_DICTIONARY_SQL = f"WITH {_LIVE_TABS} {_union(_dictionary_of)}"

# Which money column of the P&L each tab's amounts belong to.
_MONEY_OF = {"tattoo_tab": "rev", "art_tab": "rev", "makeup_tab": "rev", "expense_tab": "exp",
             "withdrawal_tab": "wd"}


def _is_bad(amount: str) -> str:
    return (f"(replace({amount}, ',', '') <> '' AND NOT regexp_matches("
            f"replace({amount}, ',', ''), {_AMOUNT_CORE}))")


def _amount_as(money: str, amount: str) -> str:
    return ", ".join((_amount(amount) if name == money else "CAST(NULL AS DOUBLE)") + f" AS {name}"
                     for name in ("rev", "exp", "wd"))


def _snapshot_flows(t, key, date, amount, cells):
    days = ("2026-07-29", "2026-07-30", "2026-07-31")
    return "\nUNION ALL\n".join(f"""
SELECT DATE '{d}' AS run_date, workbook, CAST(date_trunc('month', {_date(date)}) AS DATE) AS month,
       {_amount_as(_MONEY_OF[t], amount)}, {_is_bad(amount)} AS bad
FROM (SELECT * FROM {t} WHERE CAST(timezone('UTC', extracted_at) AS DATE) <= DATE '{d}'
      QUALIFY row_number() OVER (PARTITION BY workbook, row_no ORDER BY extracted_at DESC) = 1) s
WHERE {key} <> ''""" for d in days)


PNL_FROM_SNAPSHOTS_SQL = f"""
SELECT run_date, workbook, month, {_PNL_MEASURES},
       CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS n_bad_amounts
FROM ({_union(_snapshot_flows)}) f GROUP BY run_date, workbook, month
"""


def _exports(table: str, export: str) -> str:
    """Tabs of every export with their status, and the data rows of the good ones."""
    return f"""
WITH ex AS (SELECT DISTINCT {export} FROM {table}),
st AS (SELECT {export}, sheet, max(row_no) AS last_row FROM {table} GROUP BY ALL),
hd AS (
  SELECT {export}, g.sheet, g.cells AS header
  FROM {table} g JOIN sheet_configs c ON g.sheet = c.sheet AND g.row_no = c.header_row
),
audit AS (
  SELECT {export}, sheet, header_row, coalesce(header, CAST([] AS VARCHAR[])) AS header,
         CASE WHEN last_row >= header_row
               AND len(list_filter(required, lambda x: NOT list_contains(header, x))) = 0
               AND len(list_distinct(list_transform(header, lambda h: lower(h)))) = len(header)
              THEN 'success' ELSE 'failed' END AS status
  FROM (SELECT * FROM ex, sheet_configs) p
  LEFT JOIN st USING ({export}, sheet) LEFT JOIN hd USING ({export}, sheet)
),
landed AS (
  SELECT {export}, sheet, header, cells
  FROM {table} JOIN audit USING ({export}, sheet)
  WHERE status = 'success' AND row_no > header_row
    AND len(list_filter(cells, lambda x: regexp_matches(x, '[^{_WS_CLASS[1:-1]}]'))) > 0
)"""


GRID_LANDING_HISTORY_SQL = f"""{_exports('sheet_grid_history', 'workbook, exported_at')},
bags AS (
  SELECT workbook, exported_at, sheet, content, count(*) AS n
  FROM (SELECT *, list_sort(list_filter(list_zip(header, cells[1:len(header)]),
                                        lambda x: x[1] IS NOT NULL AND x[2] <> '')) AS content FROM landed) r
  GROUP BY ALL
),
good AS (
  SELECT workbook, exported_at, sheet,
         lag(exported_at) OVER (PARTITION BY workbook, sheet ORDER BY exported_at) AS before_at
  FROM audit WHERE status = 'success'
),
steps AS (
  SELECT g.workbook, g.exported_at, g.sheet, b.content, b.n AS now, 0 AS before
  FROM good g JOIN bags b USING (workbook, exported_at, sheet)
  UNION ALL
  SELECT g.workbook, g.exported_at, g.sheet, b.content, 0, b.n
  FROM good g JOIN bags b ON g.workbook = b.workbook AND g.sheet = b.sheet AND g.before_at = b.exported_at
),
changes AS (
  SELECT workbook, exported_at, sheet, sum(greatest(now - before, 0)) AS added,
         sum(greatest(before - now, 0)) AS removed
  FROM (SELECT workbook, exported_at, sheet, content, sum(now) AS now, sum(before) AS before
        FROM steps GROUP BY ALL) s GROUP BY ALL
)
SELECT a.workbook, a.exported_at, a.sheet, a.status,
       (SELECT max(g.exported_at) FROM good g WHERE g.workbook = a.workbook AND g.sheet = a.sheet
        AND g.exported_at <= a.exported_at) AS landed_from,
       (SELECT count(*) FROM landed l WHERE l.workbook = a.workbook AND l.sheet = a.sheet
        AND l.exported_at = (SELECT max(g.exported_at) FROM good g WHERE g.workbook = a.workbook
                             AND g.sheet = a.sheet AND g.exported_at <= a.exported_at)) AS n_rows,
       CAST(coalesce(c.added, 0) AS BIGINT) AS n_added,
       CAST(coalesce(c.removed, 0) AS BIGINT) AS n_removed
FROM audit a LEFT JOIN changes c USING (workbook, exported_at, sheet)
"""


def _exported_flows(sheet: str, money: str, key: str, date: str, amount: str) -> str:
    def cell(header: str) -> str:
        return f"coalesce(cells[list_position(header, '{header}')], '')"

    return f"""
SELECT workbook, sheet, {_date('d')} AS day, {_amount_as(money, 'a')}, {_is_bad('a')} AS bad
FROM (SELECT workbook, sheet, {cell(key)} AS k, {cell(date)} AS d, {cell(amount)} AS a
      FROM landed WHERE sheet = '{sheet}') x WHERE k <> ''"""


BOOKS_FROM_EXPORTS_SQL = f"""{_exports('sheet_grid', 'workbook')},
flows AS (
  {_exported_flows('Tatuajes', 'rev', 'Nombre', 'Fecha tattoo', 'Precio ($)')} UNION ALL
  {_exported_flows('Arte', 'rev', 'Nombre', 'Fecha', 'Precio ($)')} UNION ALL
  {_exported_flows('Maquillaje', 'rev', 'Nombre', 'Fecha', 'Precio ($)')} UNION ALL
  {_exported_flows('💸 Gastos', 'exp', 'Fecha', 'Fecha', 'Monto ($)')} UNION ALL
  {_exported_flows('💸 Retiros', 'wd', 'Fecha', 'Fecha', 'Monto ($)')}
),
faulty AS (SELECT DISTINCT workbook, sheet FROM flows WHERE bad),
failed AS (
  SELECT workbook, count(*) FILTER (WHERE status = 'failed' OR f.sheet IS NOT NULL) AS n
  FROM audit LEFT JOIN faulty f USING (workbook, sheet) GROUP BY workbook
)
SELECT p.*, CAST(f.n AS BIGINT) AS n_failed_tabs
FROM (SELECT workbook, CAST(date_trunc('month', day) AS DATE) AS month, {_PNL_MEASURES}
      FROM flows ANTI JOIN faulty USING (workbook, sheet) GROUP BY ALL) p JOIN failed f USING (workbook)
"""


STREAM_CLIENT_LAPSES_SQL = f"""
WITH v AS (
  SELECT DISTINCT workbook, client_name, transaction_date AS d FROM ({SALES_LEDGER_SQL}) s
  WHERE transaction_date <= DATE '2026-07-31'
),
n AS (
  SELECT a.workbook, a.client_name, a.d, min(b.d) AS next
  FROM v a LEFT JOIN v b ON a.workbook IS NOT DISTINCT FROM b.workbook
    AND a.client_name IS NOT DISTINCT FROM b.client_name AND b.d > a.d
  GROUP BY ALL
)
SELECT workbook, client_name, d AS last_visit, CAST(d + 181 AS DATE) AS lapsed_on, next AS returned_on
FROM n WHERE d + 181 <= DATE '2026-07-31' AND (next IS NULL OR next - d > 181)
"""
