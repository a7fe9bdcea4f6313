"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result straight from the input tables,
registered as views under their own names.  The test suite runs these in
DuckDB and compares them with the Spark jobs.  Money is summed as
DECIMAL(18,2) and rounded by scaling, exactly as the jobs do.
"""

from __future__ import annotations

# Silver transactions: positive decimal amounts, padded codes, lenient dates.
SILVER_TRANSACTIONS_SQL = r"""
SELECT address, city_state, lpad(mcc, 4, '0') AS mcc, merchant, txn_code, txn_code_desc,
       txn_type, txn_type_desc, txn_number,
       TRY_CAST(amount AS DOUBLE) AS amount,
       CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              OR regexp_full_match(txn_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
            THEN CAST(try_strptime(replace(txn_date, '/', '-'), '%Y-%m-%d') AS DATE) END AS txn_date,
       TRY_CAST(time_hhmmss AS INTEGER) AS time_hhmmss,
       recurring, customer_id, export_file, received_at
FROM card_transactions
WHERE regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(amount AS DOUBLE) > 0
"""


def _smallint(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\s*[-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*') "
        f"THEN TRY_CAST(round(TRY_CAST(trim({c}) AS DECIMAL(38,10))) AS SMALLINT) END AS {c}"
    )


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"OR regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') "
        f"THEN CAST(try_strptime(replace({c}, '/', '-'), '%Y-%m-%d') AS DATE) END AS {c}"
    )


# Silver customers: unambiguous ids, typed fields.
SILVER_CUSTOMERS_SQL = f"""
WITH candidates AS (
  SELECT * FROM customer_records WHERE customer_id IS NOT NULL AND customer_id <> ''
), single AS (
  SELECT * FROM candidates
  WHERE customer_id IN (SELECT customer_id FROM candidates GROUP BY customer_id HAVING count(*) = 1)
)
SELECT customer_id, individual, {_smallint('age')}, gender, industry_code, {_date('customer_since')},
       {_smallint('tenure_years')}, {_smallint('tenure_extra_months')},
       svc_wealth = 'Yes' AS svc_wealth, svc_payroll = 'Yes' AS svc_payroll,
       svc_merchant = 'Yes' AS svc_merchant, svc_treasury = 'Yes' AS svc_treasury,
       svc_pling = 'Yes' AS svc_pling, svc_able = 'Yes' AS svc_able,
       time_deposit, deposit, loan, credit_card, atm_card, debit_card,
       {_smallint('n_checking')}, {_smallint('n_time_deposits')}, {_smallint('n_loans')},
       {_smallint('n_credit_cards')}, primary_flag
FROM single
"""

CODE_DICTIONARY_SQL = """
SELECT lpad(mcc, 4, '0') AS mcc, TRY_CAST(txn_count AS INTEGER) AS txn_count,
       CASE WHEN label IS NULL OR label = '' THEN 'Unknown' ELSE label END AS label
FROM mcc_codes
"""

CATEGORY_MART_SQL = f"""
WITH codes AS ({CODE_DICTIONARY_SQL}),
rules AS (SELECT lpad(mcc, 4, '0') AS mcc, max(category) AS category FROM category_rules GROUP BY 1)
SELECT c.mcc, c.label, coalesce(r.category, 'Other') AS category
FROM codes c LEFT JOIN rules r ON c.mcc = r.mcc
"""

_WITH_BASE = f"""
WITH silver AS ({SILVER_TRANSACTIONS_SQL}),
mart AS ({CATEGORY_MART_SQL}),
lookup AS (SELECT DISTINCT mcc, category FROM mart),
scoped AS (
  SELECT s.*, m.cluster, m.cluster_name
  FROM silver s JOIN segment_members m ON s.customer_id = m.customer_id
  WHERE s.txn_date BETWEEN DATE '2025-11-20' AND DATE '2026-01-24'
)
"""

_SPEND = "round(CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) * 100) / 100"
_MEAN = "round(CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) * 100) / 100"

CATEGORY_SPEND_SQL = _WITH_BASE + f"""
SELECT coalesce(l.category, 'Unknown') AS category, count(*) AS transaction_count,
       {_SPEND} AS total_spend, {_MEAN} AS avg_amount, count(DISTINCT customer_id) AS unique_customers
FROM scoped s LEFT JOIN lookup l ON s.mcc = l.mcc
GROUP BY 1 ORDER BY total_spend DESC, category
"""

DAILY_PATTERN_SQL = _WITH_BASE + f"""
SELECT CAST(dayofweek(txn_date) AS INTEGER) AS day_num, dayname(txn_date) AS day_name,
       count(*) AS transaction_count, {_MEAN} AS avg_amount, {_SPEND} AS total_spend
FROM scoped GROUP BY 1, 2 ORDER BY 1
"""

HOURLY_PATTERN_SQL = _WITH_BASE + f"""
SELECT CAST(time_hhmmss // 10000 AS INTEGER) AS hour, count(*) AS transaction_count,
       {_MEAN} AS avg_amount, {_SPEND} AS total_spend
FROM scoped GROUP BY 1 ORDER BY 1 NULLS LAST
"""

MONTHLY_TREND_SQL = _WITH_BASE + f"""
SELECT monthname(txn_date) AS month, CAST(month(txn_date) AS INTEGER) AS month_num,
       count(*) AS transaction_count, count(DISTINCT customer_id) AS active_customers,
       {_MEAN} AS avg_amount, {_SPEND} AS total_spend
FROM scoped GROUP BY 1, 2 ORDER BY 2
"""

TOP_MERCHANTS_SQL = _WITH_BASE + f"""
SELECT merchant, count(*) AS transaction_count, {_SPEND} AS total_spend,
       count(DISTINCT customer_id) AS unique_customers
FROM scoped GROUP BY 1 ORDER BY total_spend DESC, merchant NULLS LAST LIMIT 20
"""

TOP_LOCATIONS_SQL = _WITH_BASE + f"""
SELECT *, state = 'ME' AS home FROM (
  SELECT upper(trim(left(city_state, length(city_state) - 2))) AS city, right(city_state, 2) AS state,
         count(*) AS transaction_count, {_SPEND} AS total_spend,
         count(DISTINCT customer_id) AS unique_customers
  FROM scoped WHERE city_state IS NOT NULL AND length(city_state) > 2
  GROUP BY 1, 2 ORDER BY total_spend DESC, city, state LIMIT 30
) t ORDER BY total_spend DESC, city, state
"""

SEGMENT_GEO_SQL = _WITH_BASE + f"""
SELECT cluster_name,
       CASE WHEN right(city_state, 2) = 'ME' THEN 'In-State (Maine)' ELSE 'Out-of-State' END AS location,
       count(*) AS txn_count, {_SPEND} AS total_spend, count(DISTINCT customer_id) AS unique_customers
FROM scoped WHERE city_state IS NOT NULL AND length(city_state) >= 2
GROUP BY 1, 2 ORDER BY 1, 2
"""

SEGMENT_RECURRING_SQL = _WITH_BASE + f"""
SELECT cluster_name, CASE WHEN recurring = 'Y' THEN 'Recurring' ELSE 'Non-Recurring' END AS txn_type,
       count(*) AS txn_count, {_SPEND} AS total_spend, {_MEAN} AS avg_amount
FROM scoped GROUP BY 1, 2 ORDER BY 1, 2
"""


def _top_per_segment(filter_sql: str, group_expr: str, group_name: str) -> str:
    return _WITH_BASE + f"""
SELECT cluster_name, {group_name}, txn_count, total_spend, unique_customers FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_name
                               ORDER BY total_spend DESC, {group_name} NULLS LAST) AS rn
  FROM (
    SELECT cluster_name, {group_expr} AS {group_name}, count(*) AS txn_count, {_SPEND} AS total_spend,
           count(DISTINCT customer_id) AS unique_customers
    FROM scoped WHERE {filter_sql} GROUP BY 1, 2
  ) g
) r WHERE rn <= 10 ORDER BY cluster_name, rn
"""


_CITY = "left(city_state, greatest(length(city_state) - 2, 0))"
SEGMENT_HOME_MERCHANTS_SQL = _top_per_segment("right(city_state, 2) = 'ME'", "merchant", "merchant")
SEGMENT_HOME_CITIES_SQL = _top_per_segment("right(city_state, 2) = 'ME'", _CITY, "city")
SEGMENT_AWAY_MERCHANTS_SQL = _top_per_segment(
    "city_state IS NOT NULL AND right(city_state, 2) <> 'ME'", "merchant", "merchant")
SEGMENT_AWAY_CITIES_SQL = _top_per_segment(
    "city_state IS NOT NULL AND right(city_state, 2) <> 'ME'", _CITY, "city")

# Transaction profiling over all silver rows.
_WITH_SILVER = f"WITH silver AS ({SILVER_TRANSACTIONS_SQL})\n"

TRANSACTION_OVERVIEW_SQL = _WITH_SILVER + """
SELECT count(*) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
       min(txn_date) AS earliest_date, max(txn_date) AS latest_date FROM silver
"""

AMOUNT_SUMMARY_SQL = _WITH_SILVER + f"""
SELECT round(min(amount) * 100) / 100 AS min_amount, round(max(amount) * 100) / 100 AS max_amount,
       {_MEAN} AS avg_amount, round(median(amount) * 100) / 100 AS median_amount FROM silver
"""

AMOUNT_BUCKETS_SQL = _WITH_SILVER + """
SELECT bucket, count(*) AS count FROM (
  SELECT CASE WHEN amount < 10 THEN '0-10' WHEN amount < 50 THEN '10-50' WHEN amount < 100 THEN '50-100'
              WHEN amount < 500 THEN '100-500' WHEN amount < 1000 THEN '500-1000' ELSE '1000+' END AS bucket,
         CASE WHEN amount < 10 THEN 0 WHEN amount < 50 THEN 10 WHEN amount < 100 THEN 50
              WHEN amount < 500 THEN 100 WHEN amount < 1000 THEN 500 ELSE 1000 END AS lo
  FROM silver) b
GROUP BY bucket, lo ORDER BY lo
"""

WEEKDAY_COUNTS_SQL = _WITH_SILVER + """
SELECT dayname(txn_date) AS day_name, CAST(dayofweek(txn_date) AS INTEGER) AS day_num, count(*) AS count
FROM silver GROUP BY 1, 2 ORDER BY 2 NULLS LAST
"""

HOURLY_VOLUME_SQL = _WITH_SILVER + f"""
SELECT CAST(time_hhmmss // 10000 AS INTEGER) AS hour, count(*) AS count, {_SPEND} AS total_amount,
       {_MEAN} AS avg_amount
FROM silver WHERE time_hhmmss IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TRANSACTION_MIX_SQL = _WITH_SILVER + """
SELECT 'type' AS dimension, txn_type AS value, txn_type_desc AS description, count(*) AS count FROM silver GROUP BY 2, 3
UNION ALL
SELECT 'code', txn_code, txn_code_desc, count(*) FROM silver GROUP BY 2, 3
UNION ALL
SELECT 'recurring', recurring, CAST(NULL AS VARCHAR), count(*) FROM silver GROUP BY 2
"""

CUSTOMER_ACTIVITY_SQL = _WITH_SILVER + f"""
SELECT customer_id, count(*) AS txn_count, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spend,
       {_MEAN} AS avg_amount
FROM silver GROUP BY 1 ORDER BY 1 NULLS LAST
"""

ACTIVITY_BUCKETS_SQL = _WITH_SILVER + """
SELECT bucket, count(*) AS customers FROM (
  SELECT CASE WHEN n < 10 THEN '0-10' WHEN n < 50 THEN '10-50' WHEN n < 100 THEN '50-100'
              WHEN n < 200 THEN '100-200' WHEN n < 500 THEN '200-500' ELSE '500+' END AS bucket,
         CASE WHEN n < 10 THEN 0 WHEN n < 50 THEN 10 WHEN n < 100 THEN 50
              WHEN n < 200 THEN 100 WHEN n < 500 THEN 200 ELSE 500 END AS lo
  FROM (SELECT customer_id, count(*) AS n FROM silver GROUP BY 1) c) b
GROUP BY bucket, lo ORDER BY lo
"""

DAILY_TIMELINE_SQL = _WITH_SILVER + f"""
SELECT txn_date, count(*) AS count, {_SPEND} AS total_amount FROM silver GROUP BY 1 ORDER BY 1 NULLS LAST
"""

TOP_CODES_SQL = _WITH_SILVER + f"""
SELECT mcc, count(*) AS count, {_MEAN} AS avg_amount FROM silver WHERE mcc IS NOT NULL
GROUP BY 1 ORDER BY count DESC, mcc LIMIT 15
"""

CATEGORY_VOLUME_SQL = _WITH_BASE + f"""
SELECT l.category, count(*) AS txn_count, {_MEAN} AS avg_amount
FROM silver s LEFT JOIN lookup l ON s.mcc = l.mcc GROUP BY 1 ORDER BY txn_count DESC
"""

WEEKEND_SPLIT_SQL = _WITH_SILVER + f"""
SELECT CASE WHEN dayofweek(txn_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(*) AS count, {_MEAN} AS avg_amount FROM silver GROUP BY 1 ORDER BY 1
"""

MONTHLY_VOLUME_SQL = _WITH_SILVER + f"""
SELECT monthname(txn_date) AS month, CAST(month(txn_date) AS INTEGER) AS month_num, count(*) AS count,
       {_SPEND} AS total_amount FROM silver GROUP BY 1, 2 ORDER BY 2 NULLS LAST
"""

SPLIT_LOCATIONS_SQL = _WITH_SILVER + f"""
SELECT city_state, {_CITY} AS city, right(city_state, 2) AS state,
       upper(trim({_CITY})) AS city_norm, count(*) AS txn_count
FROM silver WHERE city_state IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MISSING_LOCATION_ROWS_SQL = _WITH_SILVER + """
SELECT * FROM silver WHERE city_state IS NULL OR city_state IN ('', 'NA')
"""

CODE_FREQUENCY_SQL = r"""
SELECT regexp_replace(mcc, '^\s+|\s+$', '', 'g') AS mcc, count(*) AS txn_count FROM card_transactions
WHERE mcc IS NOT NULL AND regexp_replace(mcc, '^\s+|\s+$', '', 'g') <> ''
GROUP BY 1 ORDER BY txn_count DESC, mcc
"""

# En dash, em dash, curly single and double quotes, no-break space -> ASCII.
NORMALIZE_CODE_LABELS_SQL = """
SELECT mcc, translate(label, chr(8211) || chr(8212) || chr(8216) || chr(8217) || chr(8220) || chr(8221) || chr(160),
                      '--' || chr(39) || chr(39) || '"" ') AS label
FROM mcc_codes
"""

# Customer profiling over silver customers.
_WITH_CUST = f"WITH cust AS ({SILVER_CUSTOMERS_SQL})\n"

CUSTOMER_OVERVIEW_SQL = _WITH_CUST + """
SELECT count(*) AS total_customers, count(DISTINCT customer_id) AS unique_customers,
       count(*) FILTER (WHERE individual = 'Y') AS individuals,
       count(*) FILTER (WHERE individual = 'N') AS non_individuals FROM cust
"""

CUSTOMER_TYPE_BY_GENDER_SQL = _WITH_CUST + """
SELECT individual, gender, count(*) AS count FROM cust GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 3 DESC
"""

EXTREME_AGE_ROLLUP_SQL = _WITH_CUST + """
SELECT age, count(*) AS customers FROM cust WHERE age > 100 GROUP BY age
UNION ALL
SELECT CAST(NULL AS SMALLINT), count(*) FROM cust WHERE age > 100
ORDER BY age DESC NULLS FIRST
"""

TENURE_MONTHS_SQL = _WITH_CUST + """
SELECT customer_id, CAST(tenure_years AS INTEGER) * 12 + CAST(tenure_extra_months AS INTEGER) AS total_months,
       (CAST(tenure_years AS INTEGER) * 12 + CAST(tenure_extra_months AS INTEGER)) / 12.0 AS tenure_in_years
FROM cust WHERE tenure_years IS NOT NULL
"""

ACCOUNT_COUNT_STATS_SQL = _WITH_CUST + """
SELECT round(avg(n_checking) * 100) / 100 AS avg_checking, round(avg(n_time_deposits) * 100) / 100 AS avg_time_deposits,
       round(avg(n_loans) * 100) / 100 AS avg_loans, round(avg(n_credit_cards) * 100) / 100 AS avg_credit_cards,
       max(n_checking) AS max_checking, max(n_time_deposits) AS max_time_deposits,
       max(n_loans) AS max_loans, max(n_credit_cards) AS max_credit_cards FROM cust
"""

PRIMARY_FLAG_SHARE_SQL = _WITH_CUST + """
SELECT primary_flag, count(*) AS customer_count,
       round(count(*) * 100.0 / sum(count(*)) OVER () * 10) / 10 AS pct
FROM cust WHERE individual = 'Y' GROUP BY 1 ORDER BY 2 DESC
"""

# Customer activity joined to individuals (cohorts).
_WITH_COHORT = f"""
WITH silver AS ({SILVER_TRANSACTIONS_SQL}),
cust AS ({SILVER_CUSTOMERS_SQL}),
act AS (
  SELECT customer_id, count(*) AS txn_count,
         CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spend,
         CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS mean_amount
  FROM silver GROUP BY 1
),
ind AS (SELECT c.*, a.txn_count, a.total_spend, a.mean_amount FROM cust c JOIN act a USING (customer_id)
        WHERE c.individual = 'Y')
"""

USAGE_BY_PRIMARY_FLAG_SQL = _WITH_COHORT + """
SELECT primary_flag, count(*) AS customer_count, avg(txn_count) AS avg_transactions,
       avg(total_spend) AS avg_total_spend, avg(mean_amount) AS avg_txn_amount
FROM ind GROUP BY 1 ORDER BY 1 NULLS LAST
"""

AGE_VALIDITY_COUNTS_SQL = _WITH_COHORT + """
SELECT CASE WHEN age = 0 THEN 'Age = 0' WHEN age < 18 THEN 'Age < 18' WHEN age >= 18 THEN 'Age >= 18'
            ELSE 'Age NULL' END AS age_bucket, count(DISTINCT customer_id) AS customer_count
FROM ind GROUP BY 1 ORDER BY 2 DESC, 1
"""

# Customer features (feature window 2025-11-20 .. 2026-01-25).
_WITH_WINDOW = f"""
WITH silver AS ({SILVER_TRANSACTIONS_SQL}),
mart AS ({CATEGORY_MART_SQL}),
lookup AS (SELECT DISTINCT mcc, category FROM mart),
win AS (SELECT s.*, coalesce(l.category, 'Other') AS category
        FROM silver s LEFT JOIN lookup l ON s.mcc = l.mcc
        WHERE s.txn_date BETWEEN DATE '2025-11-20' AND DATE '2026-01-25')
"""

CUSTOMER_SPEND_FEATURES_SQL = _WITH_WINDOW + f""",
cust AS ({SILVER_CUSTOMERS_SQL})
SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spend,
       count(*) AS transaction_count, {_MEAN} AS avg_transaction_amount,
       round(median(amount) * 100) / 100 AS median_transaction_amount,
       round(stddev_samp(amount) * 100) / 100 AS std_transaction_amount,
       max(amount) AS max_transaction_amount, min(amount) AS min_transaction_amount
FROM win WHERE customer_id IN (SELECT customer_id FROM cust) GROUP BY 1
"""

CUSTOMER_MERCHANT_FEATURES_SQL = _WITH_WINDOW + """,
g AS (SELECT customer_id, merchant, count(*) AS v, sum(CAST(amount AS DECIMAL(18,2))) AS s
      FROM win GROUP BY customer_id, merchant)
SELECT customer_id, count(merchant) AS unique_merchants,
       round(CAST(max(s) AS DOUBLE) / CAST(sum(s) AS DOUBLE) * 10000) / 10000 AS top_merchant_share,
       round(count(*) FILTER (WHERE v > 1) / count(*) * 10000) / 10000 AS repeat_merchant_rate,
       round(CAST(sum(v - 1) AS DOUBLE) / sum(v) * 10000) / 10000 AS repeat_transaction_rate,
       round(CAST(sum(v) AS DOUBLE) / count(*) * 100) / 100 AS avg_visits_per_merchant
FROM g GROUP BY customer_id
"""

CUSTOMER_TREND_FEATURES_SQL = _WITH_WINDOW + """,
m AS (
  SELECT customer_id,
    CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE year(txn_date) = 2025 AND month(txn_date) = 11) AS DOUBLE)
      / count(*) FILTER (WHERE year(txn_date) = 2025 AND month(txn_date) = 11) AS nov,
    CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE year(txn_date) = 2025 AND month(txn_date) = 12) AS DOUBLE)
      / count(*) FILTER (WHERE year(txn_date) = 2025 AND month(txn_date) = 12) AS dec,
    CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE year(txn_date) = 2026 AND month(txn_date) = 1) AS DOUBLE)
      / count(*) FILTER (WHERE year(txn_date) = 2026 AND month(txn_date) = 1) AS jan
  FROM win GROUP BY 1
)
SELECT customer_id, round(dec / nov * 10000) / 10000 AS dec_to_nov_avg_amount_ratio,
       round(jan / dec * 10000) / 10000 AS jan_to_dec_avg_amount_ratio FROM m
"""


# The 19 category shares, in feature order: (category, share column).
_SHARES = (
    ("Grocery", "grocery_share"), ("Dining", "dining_share"), ("Gas", "gas_share"),
    ("Digital/Subscriptions", "digital_share"), ("Electronics/Computers", "electronics_share"),
    ("Telecom/Cable", "telecom_share"), ("Retail", "retail_share"), ("Healthcare", "healthcare_share"),
    ("Pets", "pets_share"), ("Home/Hardware", "home_share"), ("Automotive", "automotive_share"),
    ("Clothing", "clothing_share"), ("Entertainment/Leisure", "entertainment_share"),
    ("Financial Services", "financial_share"), ("Personal Care", "personal_care_share"),
    ("Transportation", "transport_share"), ("Utilities", "utilities_share"),
    ("Government/Community", "government_share"), ("Other", "other_share"),
)
_SHARE_EXPRS = ",\n       ".join(
    f"coalesce(round(CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE category = '{c}') AS DOUBLE)"
    f" / CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) * 10000) / 10000, 0.0) AS {n}"
    for c, n in _SHARES
)


def _month_sum(y: int, m: int) -> str:
    return (f"CAST(sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE year(txn_date) = {y} "
            f"AND month(txn_date) = {m}) AS DOUBLE)")


def _month_days(y: int, m: int) -> str:
    return f"count(DISTINCT txn_date) FILTER (WHERE year(txn_date) = {y} AND month(txn_date) = {m})"


CUSTOMER_CATEGORY_SHARES_SQL = _WITH_WINDOW + f"""
SELECT customer_id, {_SHARE_EXPRS}
FROM win GROUP BY customer_id
"""

CUSTOMER_TEMPORAL_FEATURES_SQL = _WITH_WINDOW + f""",
m AS (
  SELECT customer_id, count(*) AS n, count(*) FILTER (WHERE dayofweek(txn_date) IN (0, 6)) AS wk,
         {_month_sum(2025, 11)} / nullif({_month_days(2025, 11)}, 0) AS nov,
         {_month_sum(2025, 12)} / nullif({_month_days(2025, 12)}, 0) AS dec,
         {_month_sum(2026, 1)} / nullif({_month_days(2026, 1)}, 0) AS jan
  FROM win GROUP BY customer_id
)
SELECT customer_id, round(wk / n * 10000) / 10000 AS weekend_share,
       round(n / (66 / 7) * 100) / 100 AS avg_transactions_per_week,
       round(dec / nov * 10000) / 10000 AS dec_to_nov_daily_spend_ratio,
       round(jan / dec * 10000) / 10000 AS jan_to_dec_daily_spend_ratio
FROM m
"""

_DEMOGRAPHICS = """
       c.age, c.tenure_years, c.n_checking, c.n_time_deposits, c.n_loans, c.n_credit_cards,
       CAST(coalesce(c.gender = 'M', false) AS INTEGER) AS is_male,
       CAST(coalesce(c.gender = 'F', false) AS INTEGER) AS is_female,
       CAST(coalesce(c.deposit = 'Y', false) AS INTEGER) AS has_deposit,
       CAST(coalesce(c.loan = 'Y', false) AS INTEGER) AS has_loan,
       CAST(coalesce(c.credit_card = 'Y', false) AS INTEGER) AS has_creditcard,
       CAST(coalesce(c.atm_card = 'Y', false) AS INTEGER) AS has_atm,
       CAST(coalesce(c.debit_card = 'Y', false) AS INTEGER) AS has_debit,
       CAST(coalesce(c.primary_flag = 'Y', false) AS INTEGER) AS is_primary,
       CAST(coalesce(c.svc_wealth, false) AS INTEGER) AS is_wealth,
       CAST(coalesce(c.svc_payroll, false) AS INTEGER) AS is_payroll,
       CAST(coalesce(c.svc_pling, false) AS INTEGER) AS is_pling,
       CAST(coalesce(c.svc_able, false) AS INTEGER) AS is_able"""

CUSTOMER_DEMOGRAPHIC_FEATURES_SQL = _WITH_WINDOW + f""",
cust AS ({SILVER_CUSTOMERS_SQL})
SELECT c.customer_id, {_DEMOGRAPHICS}
FROM cust c WHERE c.customer_id IN (SELECT customer_id FROM win)
"""

_FEATURE_TABLE = _WITH_WINDOW + f""",
cust AS ({SILVER_CUSTOMERS_SQL}),
agg AS (
  SELECT customer_id,
         CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS total_spend, count(*) AS transaction_count,
         {_MEAN} AS avg_transaction_amount,
         round(median(amount) * 100) / 100 AS median_transaction_amount,
         round(stddev_samp(amount) * 100) / 100 AS std_transaction_amount,
         max(amount) AS max_transaction_amount, min(amount) AS min_transaction_amount,
         {_SHARE_EXPRS},
         count(*) FILTER (WHERE dayofweek(txn_date) IN (0, 6)) AS wk,
         {_month_sum(2025, 11)} / nullif({_month_days(2025, 11)}, 0) AS nov_d,
         {_month_sum(2025, 12)} / nullif({_month_days(2025, 12)}, 0) AS dec_d,
         {_month_sum(2026, 1)} / nullif({_month_days(2026, 1)}, 0) AS jan_d,
         {_month_sum(2025, 11)} / count(*) FILTER (WHERE year(txn_date) = 2025 AND month(txn_date) = 11) AS nov_m,
         {_month_sum(2025, 12)} / count(*) FILTER (WHERE year(txn_date) = 2025 AND month(txn_date) = 12) AS dec_m,
         {_month_sum(2026, 1)} / count(*) FILTER (WHERE year(txn_date) = 2026 AND month(txn_date) = 1) AS jan_m
  FROM win GROUP BY customer_id
),
g AS (SELECT customer_id, merchant, count(*) AS v, sum(CAST(amount AS DECIMAL(18,2))) AS s
      FROM win GROUP BY customer_id, merchant),
mer AS (
  SELECT customer_id, count(merchant) AS unique_merchants,
         round(CAST(max(s) AS DOUBLE) / CAST(sum(s) AS DOUBLE) * 10000) / 10000 AS top_merchant_share,
         round(count(*) FILTER (WHERE v > 1) / count(*) * 10000) / 10000 AS repeat_merchant_rate,
         round(CAST(sum(v - 1) AS DOUBLE) / sum(v) * 10000) / 10000 AS repeat_transaction_rate,
         round(CAST(sum(v) AS DOUBLE) / count(*) * 100) / 100 AS avg_visits_per_merchant
  FROM g GROUP BY customer_id
)
SELECT a.customer_id, c.individual, a.total_spend, a.transaction_count, a.avg_transaction_amount,
       a.median_transaction_amount, a.std_transaction_amount, a.max_transaction_amount, a.min_transaction_amount,
       {", ".join("a." + n for _, n in _SHARES)},
       round(a.wk / a.transaction_count * 10000) / 10000 AS weekend_share,
       round(a.transaction_count / (66 / 7) * 100) / 100 AS avg_transactions_per_week,
       round(a.dec_d / a.nov_d * 10000) / 10000 AS dec_to_nov_daily_spend_ratio,
       round(a.jan_d / a.dec_d * 10000) / 10000 AS jan_to_dec_daily_spend_ratio,
       m.unique_merchants, m.top_merchant_share, m.repeat_merchant_rate, m.repeat_transaction_rate,
       m.avg_visits_per_merchant,
       {_DEMOGRAPHICS},
       round(a.dec_m / a.nov_m * 10000) / 10000 AS dec_to_nov_avg_amount_ratio,
       round(a.jan_m / a.dec_m * 10000) / 10000 AS jan_to_dec_avg_amount_ratio
FROM agg a JOIN cust c ON a.customer_id = c.customer_id
LEFT JOIN mer m ON a.customer_id = m.customer_id
"""

BUILD_CUSTOMER_FEATURES_SQL = _FEATURE_TABLE

SEGMENTED_FEATURES_SQL = f"""
WITH f AS ({_FEATURE_TABLE})
SELECT f.*, s.cluster, s.cluster_name FROM f JOIN segment_members s ON f.customer_id = s.customer_id
"""

SEGMENT_SIZES_SQL = f"""
WITH f AS ({SEGMENTED_FEATURES_SQL})
SELECT cluster_name, count(*) AS customers, round(count(*) * 100.0 / sum(count(*)) OVER () * 10) / 10 AS pct
FROM f GROUP BY 1 ORDER BY 1
"""

SEGMENT_CATEGORIES_SQL = f"""
WITH f AS ({SEGMENTED_FEATURES_SQL})
SELECT cluster_name, {", ".join(f"round(avg({c}_share) * 100 * 10) / 10 AS {c}" for c in (
    "grocery", "dining", "gas", "digital", "retail", "healthcare", "entertainment", "financial",
    "telecom", "utilities", "other"))}
FROM f GROUP BY 1 ORDER BY 1
"""

SEGMENTED_DEMOGRAPHICS_SQL = f"""
WITH f AS ({_FEATURE_TABLE}), cust AS ({SILVER_CUSTOMERS_SQL})
SELECT f.customer_id, c.gender, f.age
FROM f JOIN segment_members s ON f.customer_id = s.customer_id JOIN cust c ON f.customer_id = c.customer_id
"""

GENDER_MIX_SQL = f"""
WITH d AS ({SEGMENTED_DEMOGRAPHICS_SQL})
SELECT CASE WHEN gender IS NULL OR gender = '' THEN 'Not provided' ELSE gender END AS gender_label,
       count(*) AS customers, round(count(*) * 100.0 / sum(count(*)) OVER () * 10) / 10 AS pct
FROM d GROUP BY 1 ORDER BY 2 DESC, 1
"""

_FEATURE_NAMES = (
    "total_spend", "transaction_count", "avg_transaction_amount", "median_transaction_amount",
    "std_transaction_amount", "max_transaction_amount", "min_transaction_amount",
    *[n for _, n in _SHARES],
    "weekend_share", "avg_transactions_per_week", "dec_to_nov_daily_spend_ratio", "jan_to_dec_daily_spend_ratio",
    "unique_merchants", "top_merchant_share", "repeat_merchant_rate", "repeat_transaction_rate",
    "avg_visits_per_merchant", "age", "tenure_years", "n_checking", "n_time_deposits", "n_loans", "n_credit_cards",
    "is_male", "is_female", "has_deposit", "has_loan", "has_creditcard", "has_atm", "has_debit",
    "is_primary", "is_wealth", "is_payroll", "is_pling", "is_able",
    "dec_to_nov_avg_amount_ratio", "jan_to_dec_avg_amount_ratio",
)

SEGMENT_PROFILES_SQL = f"""
WITH f AS ({SEGMENTED_FEATURES_SQL}),
long AS (
  UNPIVOT (SELECT cluster_name, {", ".join(f"CAST({n} AS DOUBLE) AS {n}" for n in _FEATURE_NAMES)} FROM f)
  ON {", ".join(_FEATURE_NAMES)} INTO NAME feature VALUE value
),
pop AS (SELECT feature, avg(value) AS pm, stddev_samp(value) AS sd FROM long GROUP BY feature),
seg AS (SELECT cluster_name, feature, avg(value) AS cm FROM long GROUP BY cluster_name, feature)
SELECT seg.cluster_name, seg.feature, round(cm * 10000) / 10000 AS cluster_mean,
       round(pm * 10000) / 10000 AS population_mean,
       CASE WHEN sd > 0 THEN round((cm - pm) / sd * 10000) / 10000 END AS z_score
FROM seg JOIN pop USING (feature)
"""

HEADLINE_TOTALS_SQL = f"""
WITH m AS ({MONTHLY_TREND_SQL})
SELECT CAST(coalesce(sum(transaction_count), 0) AS BIGINT) AS total_transactions,
       CAST(sum(CAST(total_spend AS DECIMAL(20,2))) AS DOUBLE) AS total_spend,
       CAST(sum(CAST(total_spend AS DECIMAL(20,2))) AS DOUBLE) / nullif(sum(transaction_count), 0) AS spend_per_transaction
FROM m
"""

_WITH_INDIVIDUALS = _WITH_COHORT + """,
held AS (
  SELECT *, CAST(coalesce(deposit = 'Y', false) AS INTEGER) + CAST(coalesce(loan = 'Y', false) AS INTEGER)
          + CAST(coalesce(credit_card = 'Y', false) AS INTEGER) + CAST(coalesce(time_deposit = 'Y', false) AS INTEGER)
          + CAST(coalesce(debit_card = 'Y', false) AS INTEGER) + CAST(coalesce(atm_card = 'Y', false) AS INTEGER)
          + CAST(coalesce(svc_wealth, false) AS INTEGER) + CAST(coalesce(svc_payroll, false) AS INTEGER)
          + CAST(coalesce(svc_merchant, false) AS INTEGER) + CAST(coalesce(svc_treasury, false) AS INTEGER)
          + CAST(coalesce(svc_pling, false) AS INTEGER) + CAST(coalesce(svc_able, false) AS INTEGER) AS total_products,
         CASE WHEN age BETWEEN 18 AND 40 THEN 'Under 40' WHEN age BETWEEN 41 AND 61 THEN '41 to 61'
              WHEN age >= 62 THEN 'Over 61' END AS age_group
  FROM ind
)
"""

USAGE_BY_PRODUCT_COUNT_SQL = _WITH_INDIVIDUALS + """
SELECT CAST(total_products AS INTEGER) AS total_products, count(*) AS customer_count,
       round(avg(txn_count) * 100) / 100 AS avg_transactions, round(avg(total_spend) * 100) / 100 AS avg_total_spend,
       round(avg(mean_amount) * 100) / 100 AS avg_txn_amount
FROM held GROUP BY 1 ORDER BY 1
"""

USAGE_BY_AGE_GROUP_SQL = _WITH_INDIVIDUALS + """
SELECT age_group, count(*) AS customer_count,
       round(avg(txn_count) * 100) / 100 AS avg_transactions, round(avg(total_spend) * 100) / 100 AS avg_total_spend,
       round(avg(mean_amount) * 100) / 100 AS avg_txn_amount
FROM held WHERE age >= 18 GROUP BY 1
"""

CATEGORY_SHARE_BY_AGE_SQL = _WITH_INDIVIDUALS + f""",
mart AS ({CATEGORY_MART_SQL}),
lookup AS (SELECT DISTINCT mcc, category FROM mart),
rows AS (
  SELECT h.age_group, l.category, CAST(s.amount AS DECIMAL(18,2)) AS amt
  FROM silver s JOIN held h ON s.customer_id = h.customer_id LEFT JOIN lookup l ON s.mcc = l.mcc
  WHERE h.age >= 18 AND l.category IS NOT NULL AND l.category <> 'Other'
),
band AS (SELECT age_group, category, sum(amt) AS spend FROM rows GROUP BY 1, 2)
SELECT age_group, category, CAST(spend AS DOUBLE) AS total_spend,
       round(CAST(spend AS DOUBLE) * 100 / CAST(sum(spend) OVER (PARTITION BY age_group) AS DOUBLE) * 100) / 100 AS spend_share
FROM band
"""

FLAG_PENETRATION_SQL = _WITH_CUST + """
SELECT flag, kind, holders, round(holders * 100.0 / n * 10) / 10 AS pct FROM (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE debit_card = 'Y') AS debit_card, count(*) FILTER (WHERE atm_card = 'Y') AS atm_card,
    count(*) FILTER (WHERE deposit = 'Y') AS deposit, count(*) FILTER (WHERE loan = 'Y') AS loan,
    count(*) FILTER (WHERE credit_card = 'Y') AS credit_card, count(*) FILTER (WHERE time_deposit = 'Y') AS time_deposit,
    count(*) FILTER (WHERE svc_wealth) AS svc_wealth, count(*) FILTER (WHERE svc_payroll) AS svc_payroll,
    count(*) FILTER (WHERE svc_merchant) AS svc_merchant, count(*) FILTER (WHERE svc_treasury) AS svc_treasury,
    count(*) FILTER (WHERE svc_pling) AS svc_pling, count(*) FILTER (WHERE svc_able) AS svc_able
  FROM cust
) c, LATERAL (VALUES
  ('debit_card', 'product', c.debit_card), ('atm_card', 'product', c.atm_card), ('deposit', 'product', c.deposit),
  ('loan', 'product', c.loan), ('credit_card', 'product', c.credit_card), ('time_deposit', 'product', c.time_deposit),
  ('svc_wealth', 'service', c.svc_wealth), ('svc_payroll', 'service', c.svc_payroll),
  ('svc_merchant', 'service', c.svc_merchant), ('svc_treasury', 'service', c.svc_treasury),
  ('svc_pling', 'service', c.svc_pling), ('svc_able', 'service', c.svc_able)
) v(flag, kind, holders)
"""

CUSTOMER_VALUE_COUNTS_SQL = _WITH_CUST + """
SELECT 'individual' AS attribute, individual AS value, count(*) AS count FROM cust GROUP BY 2
UNION ALL SELECT 'gender', gender, count(*) FROM cust GROUP BY 2
UNION ALL SELECT 'primary_flag', primary_flag, count(*) FROM cust GROUP BY 2
"""

HOLDINGS_PER_CUSTOMER_SQL = _WITH_CUST + """
SELECT kind, CAST(holdings AS INTEGER) AS holdings, count(*) AS customers FROM (
  SELECT 'cards' AS kind, CAST(coalesce(atm_card = 'Y', false) AS INTEGER) + CAST(coalesce(debit_card = 'Y', false) AS INTEGER)
         + CAST(coalesce(credit_card = 'Y', false) AS INTEGER) AS holdings FROM cust
  UNION ALL
  SELECT 'accounts', CAST(coalesce(deposit = 'Y', false) AS INTEGER) + CAST(coalesce(time_deposit = 'Y', false) AS INTEGER)
         + CAST(coalesce(loan = 'Y', false) AS INTEGER) FROM cust
) h GROUP BY 1, 2
"""

SCOPE_REPORT_TRANSACTIONS_SQL = _WITH_BASE + "SELECT * FROM scoped"

NULL_PROFILE_SQL = _WITH_CUST + """
SELECT column_name, null_count FROM (
  UNPIVOT (SELECT """ + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in (
        "customer_id", "individual", "age", "gender", "industry_code", "customer_since", "tenure_years",
        "tenure_extra_months", "svc_wealth", "svc_payroll", "svc_merchant", "svc_treasury", "svc_pling",
        "svc_able", "time_deposit", "deposit", "loan", "credit_card", "atm_card", "debit_card", "n_checking",
        "n_time_deposits", "n_loans", "n_credit_cards", "primary_flag")) + """ FROM cust)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count
) WHERE null_count > 0
"""


SEGMENT_MIX_SHARES_SQL = f"""
WITH geo AS ({SEGMENT_GEO_SQL}), rec AS ({SEGMENT_RECURRING_SQL}),
r AS (SELECT 'geo' AS report, cluster_name, location AS group_label, txn_count FROM geo
      UNION ALL SELECT 'recurring', cluster_name, txn_type, txn_count FROM rec)
SELECT report, cluster_name, group_label, txn_count,
       txn_count * 100.0 / sum(txn_count) OVER (PARTITION BY report, cluster_name) AS pct
FROM r
"""

SEGMENT_SCORECARD_SQL = f"""
WITH f AS ({SEGMENTED_FEATURES_SQL}), geo AS ({SEGMENT_GEO_SQL}), rec AS ({SEGMENT_RECURRING_SQL}),
base AS (SELECT cluster_name, count(*) AS customers, avg(total_spend) AS avg_spend,
                avg(transaction_count) AS avg_txns, sum(total_spend) AS total_spend FROM f GROUP BY 1),
h AS (SELECT cluster_name, sum(txn_count) FILTER (WHERE location = 'In-State (Maine)') * 100.0 / sum(txn_count) AS home_pct
      FROM geo GROUP BY 1),
rc AS (SELECT cluster_name, sum(txn_count) FILTER (WHERE txn_type = 'Recurring') * 100.0 / sum(txn_count) AS recurring_pct
       FROM rec GROUP BY 1)
SELECT b.cluster_name, b.customers, b.customers * 100.0 / sum(b.customers) OVER () AS pct, b.avg_spend, b.avg_txns,
       b.total_spend, b.avg_spend / b.avg_txns AS spend_per_txn, h.home_pct, rc.recurring_pct
FROM base b LEFT JOIN h USING (cluster_name) LEFT JOIN rc USING (cluster_name)
"""

REVENUE_AT_RISK_SQL = f"""
WITH s AS ({SEGMENT_SCORECARD_SQL})
SELECT cluster_name, total_spend, CAST(row_number() OVER (ORDER BY total_spend DESC, cluster_name) AS INTEGER) AS rank,
       total_spend / max(total_spend) OVER () AS ratio_to_max
FROM s
"""

TOP_DISTINCTIVE_FEATURES_SQL = f"""
WITH p AS ({SEGMENT_PROFILES_SQL}),
r AS (SELECT cluster_name, feature, z_score,
             row_number() OVER (PARTITION BY cluster_name ORDER BY abs(z_score) DESC NULLS LAST, feature) AS rank
      FROM p)
SELECT cluster_name, CAST(rank AS INTEGER) AS rank, feature, z_score FROM r WHERE rank <= 15
"""

DISTINCTIVE_FEATURE_COUNTS_SQL = f"""
WITH p AS ({SEGMENT_PROFILES_SQL}),
c AS (SELECT cluster_name, count(*) FILTER (WHERE abs(z_score) > 0.3) AS distinctive, count(*) AS features
      FROM p GROUP BY 1)
SELECT DISTINCT s.cluster, s.cluster_name, c.distinctive, c.features
FROM c JOIN segment_members s USING (cluster_name)
"""

CATEGORY_SHIFT_BY_AGE_SQL = f"""
WITH s AS ({CATEGORY_SHARE_BY_AGE_SQL}),
p AS (SELECT category, max(spend_share) FILTER (WHERE age_group = 'Under 40') AS under_40,
             max(spend_share) FILTER (WHERE age_group = '41 to 61') AS age_41_to_61,
             max(spend_share) FILTER (WHERE age_group = 'Over 61') AS over_61
      FROM s GROUP BY 1)
SELECT category, under_40, age_41_to_61, over_61,
       round((age_41_to_61 - under_40) * 100) / 100 AS dip_vs_under40,
       round((over_61 - under_40) * 100) / 100 AS total_shift
FROM p
"""

HOLDINGS_BY_TYPE_SQL = _WITH_CUST + """
SELECT g AS holding_group, t AS holding_type, CAST(cnt AS BIGINT) AS count, round(cnt * 100.0 / n * 10) / 10 AS pct FROM (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE atm_card = 'Y') AS a, count(*) FILTER (WHERE debit_card = 'Y') AS d,
    count(*) FILTER (WHERE credit_card = 'Y') AS c, count(*) FILTER (WHERE deposit = 'Y') AS dep,
    count(*) FILTER (WHERE time_deposit = 'Y') AS td, count(*) FILTER (WHERE loan = 'Y') AS l,
    count(*) FILTER (WHERE svc_wealth) AS w, count(*) FILTER (WHERE svc_payroll) AS p,
    count(*) FILTER (WHERE svc_merchant) AS m, count(*) FILTER (WHERE svc_treasury) AS tp,
    count(*) FILTER (WHERE svc_pling) AS pl, count(*) FILTER (WHERE svc_able) AS ab
  FROM cust
) x, LATERAL (VALUES
  ('cards', 'ATM Card', x.a), ('cards', 'Debit Card', x.d), ('cards', 'Credit Card', x.c),
  ('accounts', 'Deposit', x.dep), ('accounts', 'Time Deposit', x.td), ('accounts', 'Loan', x.l),
  ('services', 'Wealth', x.w), ('services', 'Payroll', x.p), ('services', 'Merchant', x.m),
  ('services', 'TPS', x.tp), ('services', 'Pling', x.pl), ('services', 'ABLE', x.ab)
) v(g, t, cnt)
"""

CUSTOMER_NUMERIC_SUMMARY_SQL = _WITH_CUST + """
SELECT 'age' AS measure, count(*) AS total, count(age) AS non_null, round(min(age) * 10) / 10 AS min_value,
       round(max(age) * 10) / 10 AS max_value, round(avg(age) * 10) / 10 AS mean_value,
       round(median(age) * 10) / 10 AS median_value FROM cust
UNION ALL
SELECT 'tenure_years', count(*), count(tenure_years), round(min(tenure_years) * 10) / 10,
       round(max(tenure_years) * 10) / 10, round(avg(tenure_years) * 10) / 10,
       round(median(tenure_years) * 10) / 10 FROM cust
"""

LOAD_CUSTOMER_FILE_SQL = """
SELECT * FROM customer_records WHERE NOT (""" + " AND ".join(f"{c} IS NULL" for c in (
    "customer_id", "individual", "age", "gender", "industry_code", "customer_since", "tenure_years",
    "tenure_extra_months", "svc_wealth", "svc_payroll", "svc_merchant", "svc_treasury", "svc_pling",
    "svc_able", "time_deposit", "deposit", "loan", "credit_card", "atm_card", "debit_card", "n_checking",
    "n_time_deposits", "n_loans", "n_credit_cards", "primary_flag")) + ")"

LAYER_ROW_COUNTS_SQL = f"""
WITH st AS ({SILVER_TRANSACTIONS_SQL}), sc AS ({SILVER_CUSTOMERS_SQL}), bc AS ({LOAD_CUSTOMER_FILE_SQL}),
c AS (
SELECT 'transactions' AS table_name, (SELECT count(*) FROM card_transactions) AS bronze_rows,
       (SELECT count(*) FROM st) AS silver_rows
UNION ALL SELECT 'customers', (SELECT count(*) FROM bc), (SELECT count(*) FROM sc)
UNION ALL SELECT 'mcc_mapping', (SELECT count(*) FROM mcc_codes), (SELECT count(*) FROM mcc_codes)
)
SELECT table_name, bronze_rows, silver_rows, bronze_rows - silver_rows AS removed FROM c
"""

SILVER_CHECKS_SQL = f"""
WITH st AS ({SILVER_TRANSACTIONS_SQL}), sc AS ({SILVER_CUSTOMERS_SQL}), cd AS ({CODE_DICTIONARY_SQL}),
checks AS (
  SELECT 'transactions' AS table_name, 'amount_positive' AS check_name, (SELECT count(*) FROM st WHERE amount <= 0) AS failing
  UNION ALL SELECT 'transactions', 'customer_not_null', (SELECT count(*) FROM st WHERE customer_id IS NULL)
  UNION ALL SELECT 'transactions', 'date_not_null', (SELECT count(*) FROM st WHERE txn_date IS NULL)
  UNION ALL SELECT 'transactions', 'mcc_length', (SELECT count(*) FROM st WHERE mcc IS NOT NULL AND length(mcc) <> 4)
  UNION ALL SELECT 'transactions', 'amount_double', 0
  UNION ALL SELECT 'transactions', 'date_date', 0
  UNION ALL SELECT 'customers', 'id_unique', (SELECT count(*) - count(DISTINCT customer_id) FROM sc)
  UNION ALL SELECT 'customers', 'wealth_boolean', 0
  UNION ALL SELECT 'customers', 'age_smallint', 0
  UNION ALL SELECT 'mcc_mapping', 'code_count', (SELECT abs(count(*) - 478) FROM cd)
  UNION ALL SELECT 'mcc_mapping', 'mcc_length', (SELECT count(*) FROM cd WHERE length(mcc) <> 4)
  UNION ALL SELECT 'mcc_mapping', 'label_not_null', (SELECT count(*) FROM cd WHERE label IS NULL)
)
SELECT table_name, check_name, CAST(failing AS BIGINT) AS failing, failing = 0 AS passed FROM checks
"""

# The same checks once rows without a customer or a date are held in quarantine and counted apart.
VALIDATE_SILVER_SQL = f"""
WITH checks AS ({SILVER_CHECKS_SQL}), held AS (
  SELECT * FROM ({SILVER_TRANSACTIONS_SQL}) WHERE customer_id IS NULL OR txn_date IS NULL
), offending AS (
  SELECT 'amount_positive' AS check_name, (SELECT count(*) FROM held WHERE amount <= 0) AS quarantined
  UNION ALL SELECT 'customer_not_null', (SELECT count(*) FROM held WHERE customer_id IS NULL)
  UNION ALL SELECT 'date_not_null', (SELECT count(*) FROM held WHERE txn_date IS NULL)
  UNION ALL SELECT 'mcc_length', (SELECT count(*) FROM held WHERE mcc IS NOT NULL AND length(mcc) <> 4)
), counted AS (
  SELECT c.table_name, c.check_name, c.failing, CASE WHEN c.table_name = 'transactions' THEN coalesce(o.quarantined, 0) ELSE 0 END AS quarantined
  FROM checks c LEFT JOIN offending o ON c.check_name = o.check_name
)
SELECT table_name, check_name, CAST(failing - quarantined AS BIGINT) AS failing, CAST(quarantined AS BIGINT) AS quarantined,
       failing = quarantined AS passed
FROM counted
"""

# Raw line repair: split on commas; 14 pieces pass; else the code anchors the fields.
_REPAIR = r"""
WITH l AS (
  SELECT line_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS stripped FROM export_lines
), p AS (
  SELECT line_id, stripped, string_split(stripped, ',') AS pc, len(string_split(stripped, ',')) AS n FROM l
  WHERE stripped <> ''
), a AS (
  SELECT *, CASE WHEN n <> 14 THEN list_filter(range(2, 7),
              lambda i: i <= n - 11 AND regexp_full_match(trim(pc[i + 1]), '[0-9]{3,4}'))[1] END AS anchor
  FROM p
), f AS (
  SELECT line_id, stripped, n, anchor,
         CASE WHEN n = 14 OR anchor IS NOT NULL THEN 'accepted' ELSE 'rejected' END AS status,
         CASE WHEN n = 14 THEN pc[1] ELSE array_to_string(pc[1:anchor - 1], ',') END AS address,
         CASE WHEN n = 14 THEN pc[2] ELSE trim(pc[anchor]) END AS city_state,
         CASE WHEN n = 14 THEN pc[3] ELSE trim(pc[anchor + 1]) END AS mcc,
         CASE WHEN n = 14 THEN pc[4] ELSE array_to_string(pc[anchor + 2:n - 10], ',') END AS merchant,
         pc[n - 9] AS txn_code, pc[n - 8] AS txn_code_desc, pc[n - 7] AS txn_type, pc[n - 6] AS txn_type_desc,
         pc[n - 5] AS txn_number, pc[n - 4] AS amount, pc[n - 3] AS txn_date, pc[n - 2] AS time_hhmmss,
         pc[n - 1] AS recurring, pc[n] AS customer_id
  FROM a
)
"""

INGEST_EXPORT_FILES_SQL = _REPAIR + """
SELECT line_id, """ + ", ".join(f"nullif({c}, '') AS {c}" for c in (
    "address", "city_state", "mcc", "merchant", "txn_code", "txn_code_desc", "txn_type", "txn_type_desc",
    "txn_number", "amount", "txn_date", "time_hhmmss", "recurring", "customer_id")) + """
FROM f WHERE status = 'accepted'
"""

PARSE_REPORT_SQL = _REPAIR + """
SELECT count(*) FILTER (WHERE status = 'accepted') AS parsed, count(*) FILTER (WHERE status = 'rejected') AS failed,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE round(count(*) FILTER (WHERE status = 'rejected') * 100.0 / count(*) * 10000) / 10000 END AS failure_pct,
       coalesce((SELECT list(substr(stripped, 1, 120) ORDER BY line_id) FROM
                 (SELECT * FROM f WHERE status = 'rejected' ORDER BY line_id LIMIT 10)), []) AS first_rejects,
       coalesce((SELECT list(line_id ORDER BY line_id) FROM
                 (SELECT * FROM f WHERE status = 'rejected' ORDER BY line_id LIMIT 10)), []) AS first_reject_ids
FROM f
"""

_NORMALIZE = ("translate({0}, chr(8211) || chr(8212) || chr(8216) || chr(8217) || chr(8220) || chr(8221) || chr(160), "
              "'--' || chr(39) || chr(39) || '\"\" ')")

EXTRACT_CODE_LABELS_SQL = r"""
WITH rows AS (
  SELECT page, 0 AS kind, CAST(position AS BIGINT) AS position, trim(cells[1]) AS mcc,
         regexp_replace(""" + _NORMALIZE.format("cells[4]") + r""", '^\s+|\s+$', '', 'g') AS label
  FROM code_page_rows
  WHERE len(cells) >= 4 AND regexp_full_match(regexp_replace(cells[1], '^\s+|\s+$', '', 'g'), '[0-9]{4}')
    AND length(regexp_replace(""" + _NORMALIZE.format("cells[4]") + r""", '^\s+|\s+$', '', 'g')) > 3
), lines AS (
  SELECT page, unnest(string_split(""" + _NORMALIZE.format("text") + r""", chr(10))) AS raw,
         unnest(range(len(string_split(text, chr(10))))) AS position
  FROM code_page_text
), prev AS (
  SELECT page, position, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS s,
         regexp_replace(lag(raw) OVER (PARTITION BY page ORDER BY position), '^\s+|\s+$', '', 'g') AS before
  FROM lines
), text_rows AS (
  SELECT page, 1 AS kind, CAST(position AS BIGINT) AS position,
         CASE WHEN regexp_full_match(s, '[0-9]{4}\s[A-Z][^0-9].+') THEN substr(s, 1, 4) ELSE s END AS mcc,
         CASE WHEN regexp_full_match(s, '[0-9]{4}\s[A-Z][^0-9].+')
              THEN regexp_replace(substr(s, 6), '^\s+|\s+$', '', 'g') ELSE before END AS label
  FROM prev
  WHERE regexp_full_match(s, '[0-9]{4}\s[A-Z][^0-9].+')
     OR (regexp_full_match(s, '[0-9]{4}') AND regexp_matches(before, '^[A-Z]'))
), c AS (SELECT * FROM rows UNION ALL SELECT * FROM text_rows)
SELECT mcc, label FROM (
  SELECT mcc, label, row_number() OVER (PARTITION BY mcc ORDER BY page, kind, position) AS rn FROM c
) WHERE rn = 1
"""

BUILD_CODE_DICTIONARY_SQL = f"""
WITH freq AS ({CODE_FREQUENCY_SQL}), mined AS ({EXTRACT_CODE_LABELS_SQL}),
padded AS (SELECT CASE WHEN length(mcc) >= 4 THEN mcc ELSE lpad(mcc, 4, '0') END AS mcc, txn_count FROM freq),
manual AS (SELECT CASE WHEN length(mcc) >= 4 THEN mcc ELSE lpad(mcc, 4, '0') END AS mcc,
                  arg_max(label, length(mcc)) AS label FROM label_overrides GROUP BY 1)
SELECT p.mcc, p.txn_count, coalesce(o.label, m.label) AS label
FROM padded p LEFT JOIN mined m ON p.mcc = m.mcc LEFT JOIN manual o ON p.mcc = o.mcc
"""

LABEL_COVERAGE_SQL = f"""
WITH d AS ({BUILD_CODE_DICTIONARY_SQL}),
c AS (SELECT count(label) AS matched, count(*) - count(label) AS unmatched FROM d)
SELECT u.mcc, u.txn_count, c.matched, c.unmatched FROM c LEFT JOIN (SELECT * FROM d WHERE label IS NULL) u ON true
"""


# Standardised vectors of segment members with feature rows, in long form:
# NULL -> the feature's median, then centred and divided by the population SD.
_VECTORS = f"""
WITH f AS ({SEGMENTED_FEATURES_SQL}),
long AS (
  SELECT customer_id, cluster, unnest([{", ".join(f"'{n}'" for n in _FEATURE_NAMES)}]) AS feature,
         unnest([{", ".join(f"CAST({n} AS DOUBLE)" for n in _FEATURE_NAMES)}]) AS value
  FROM f
),
imp AS (SELECT customer_id, cluster, feature,
               coalesce(value, median(value) OVER (PARTITION BY feature)) AS x FROM long),
z AS (SELECT customer_id, cluster, feature,
             CASE WHEN stddev_pop(x) OVER (PARTITION BY feature) > 0
                  THEN (x - avg(x) OVER (PARTITION BY feature)) / stddev_pop(x) OVER (PARTITION BY feature)
                  ELSE 0.0 END AS z
      FROM imp),
cent AS (SELECT cluster, feature, avg(z) AS c FROM z GROUP BY 1, 2)
"""

SILHOUETTE_SCORE_SQL = _VECTORS + """,
pairs AS (
  SELECT a.customer_id AS i, a.cluster AS ci, b.cluster AS cj, sqrt(sum((a.z - b.z) * (a.z - b.z))) AS d
  FROM z a JOIN z b ON a.feature = b.feature AND a.customer_id <> b.customer_id
  GROUP BY a.customer_id, a.cluster, b.customer_id, b.cluster
),
per AS (SELECT i, ci, cj, avg(d) AS md FROM pairs GROUP BY 1, 2, 3),
s AS (
  SELECT i, max(md) FILTER (WHERE cj = ci) AS a, min(md) FILTER (WHERE cj <> ci) AS b FROM per GROUP BY i
)
SELECT avg(CASE WHEN a IS NULL OR b IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END)
         AS silhouette,
       (SELECT count(DISTINCT customer_id) FROM z) AS customers,
       (SELECT count(DISTINCT cluster) FROM z) AS clusters
FROM (SELECT DISTINCT customer_id AS i FROM z) ids LEFT JOIN s USING (i)
"""

DAVIES_BOULDIN_INDEX_SQL = _VECTORS + """,
spread AS (
  SELECT cluster, avg(d) AS s FROM (
    SELECT z.customer_id, z.cluster, sqrt(sum((z.z - cent.c) * (z.z - cent.c))) AS d
    FROM z JOIN cent USING (cluster, feature) GROUP BY 1, 2) GROUP BY 1
),
dist AS (
  SELECT a.cluster AS ci, b.cluster AS cj, sqrt(sum((a.c - b.c) * (a.c - b.c))) AS d
  FROM cent a JOIN cent b ON a.feature = b.feature AND a.cluster <> b.cluster GROUP BY 1, 2
),
r AS (SELECT ci, max((si.s + sj.s) / d) AS r FROM dist JOIN spread si ON si.cluster = ci
      JOIN spread sj ON sj.cluster = cj GROUP BY ci)
SELECT CASE WHEN (SELECT count(*) FROM spread) >= 2 THEN (SELECT avg(r) FROM r) END AS davies_bouldin,
       (SELECT count(*) FROM spread) AS clusters
"""

CALINSKI_HARABASZ_INDEX_SQL = _VECTORS + """,
g AS (SELECT feature, avg(z) AS g FROM z GROUP BY 1),
sizes AS (SELECT cluster, count(DISTINCT customer_id) AS n FROM z GROUP BY 1),
b AS (SELECT sum(n * d2) AS b FROM (
        SELECT cent.cluster, sum((cent.c - g.g) * (cent.c - g.g)) AS d2 FROM cent JOIN g USING (feature) GROUP BY 1
      ) JOIN sizes USING (cluster)),
w AS (SELECT sum((z.z - cent.c) * (z.z - cent.c)) AS w FROM z JOIN cent USING (cluster, feature)),
k AS (SELECT count(*) AS k, sum(n) AS n FROM sizes)
SELECT CASE WHEN k >= 2 AND w > 0 AND n > k THEN (b / (k - 1)) / (w / (n - k)) END AS calinski_harabasz,
       CAST(n AS BIGINT) AS customers, CAST(k AS BIGINT) AS clusters
FROM b, w, k
"""


BOX_SUMMARIES_SQL = f"""
WITH silver AS ({SILVER_TRANSACTIONS_SQL}), cust AS ({SILVER_CUSTOMERS_SQL}),
act AS (SELECT customer_id, count(*) AS n,
               CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS mean FROM silver GROUP BY 1),
v AS (
  SELECT 'age' AS series, CAST(age AS DOUBLE) AS value FROM cust WHERE age IS NOT NULL AND age <> 0
  UNION ALL SELECT 'tenure_years', CAST(tenure_years AS DOUBLE) FROM cust WHERE tenure_years IS NOT NULL
  UNION ALL SELECT 'txn_count', CAST(n AS DOUBLE) FROM act
  UNION ALL SELECT 'avg_amount', mean FROM act
),
q AS (SELECT series, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.series, q1, median, q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (series) GROUP BY q.series, q1, median, q3
"""


_HISTOGRAM_SERIES = f"""
WITH silver AS ({SILVER_TRANSACTIONS_SQL}), cust AS ({SILVER_CUSTOMERS_SQL}),
act AS (SELECT customer_id, count(*) AS n,
               CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS mean FROM silver GROUP BY 1),
v AS (
  SELECT 'age' AS series, CAST(age AS DOUBLE) AS value FROM cust WHERE age IS NOT NULL AND age <> 0
  UNION ALL SELECT 'tenure_years', CAST(tenure_years AS DOUBLE) FROM cust
            WHERE tenure_years IS NOT NULL AND tenure_years <> 0
  UNION ALL SELECT 'amount_under_500', amount FROM silver WHERE amount < 500
  UNION ALL SELECT 'txn_count', CAST(n AS DOUBLE) FROM act
  UNION ALL SELECT 'txn_count_under_500', CAST(n AS DOUBLE) FROM act WHERE n < 500
  UNION ALL SELECT 'avg_amount_under_200', mean FROM act WHERE mean < 200
)
"""

VALUE_HISTOGRAMS_SQL = _HISTOGRAM_SERIES + """,
st AS (SELECT series, min(value) AS lo, (max(value) - min(value)) / 50.0 AS w FROM v GROUP BY 1),
b AS (SELECT v.series, CASE WHEN st.w = 0 THEN 1 ELSE least(CAST(floor((value - lo) / w) AS INTEGER) + 1, 50) END AS bin
      FROM v JOIN st USING (series)),
c AS (SELECT series, bin, count(*) AS n FROM b GROUP BY 1, 2),
grid AS (SELECT series, lo, w, CAST(unnest(range(1, 51)) AS INTEGER) AS bin FROM st)
SELECT g.series, g.bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN c USING (series, bin)
"""

DENSITY_CURVES_SQL = _HISTOGRAM_SERIES + """,
st AS (SELECT series, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi FROM v GROUP BY 1
       HAVING count(*) >= 2 AND stddev_samp(value) > 0),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM st),
grid AS (SELECT series, n, h, CAST(p AS INTEGER) AS point, lo + (p - 1) * (hi - lo) / 199.0 AS x
         FROM h, LATERAL (SELECT unnest(range(1, 201)) AS p)),
w AS (SELECT series, value, count(*) AS w FROM v GROUP BY 1, 2)
SELECT g.series, g.point, g.x,
       sum(w.w * exp(-0.5 * ((g.x - w.value) / g.h) * ((g.x - w.value) / g.h)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM grid g JOIN w USING (series) GROUP BY g.series, g.point, g.x, g.n, g.h
"""


RECONCILE_REPORT_TOTALS_SQL = f"""
WITH scope AS (
  {_WITH_BASE} SELECT count(*) AS scope_count, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS scope_spend
  FROM scoped
), r AS (
  SELECT 'category_spend' AS report, sum(transaction_count) AS c, sum(CAST(total_spend AS DECIMAL(28,2))) AS s,
         count(*) AS n FROM ({CATEGORY_SPEND_SQL})
  UNION ALL SELECT 'daily_pattern', sum(transaction_count), sum(CAST(total_spend AS DECIMAL(28,2))), count(*)
  FROM ({DAILY_PATTERN_SQL})
  UNION ALL SELECT 'hourly_pattern', sum(transaction_count), sum(CAST(total_spend AS DECIMAL(28,2))), count(*)
  FROM ({HOURLY_PATTERN_SQL})
  UNION ALL SELECT 'monthly_trend', sum(transaction_count), sum(CAST(total_spend AS DECIMAL(28,2))), count(*)
  FROM ({MONTHLY_TREND_SQL})
  UNION ALL SELECT 'segment_recurring', sum(txn_count), sum(CAST(total_spend AS DECIMAL(28,2))), count(*)
  FROM ({SEGMENT_RECURRING_SQL})
)
SELECT report, CAST(c AS BIGINT) AS report_count, CAST(s AS DOUBLE) AS report_spend, scope_count, scope_spend,
       c = scope_count AND abs(CAST(s AS DOUBLE) - scope_spend) < 0.005 * n AS matches
FROM r, scope
"""

# Name -> reference SQL for the jobs of the same name.
DETECT_DISENGAGING_CUSTOMERS_SQL = f"""
WITH later AS ({SILVER_TRANSACTIONS_SQL.replace("card_transactions", "later_transactions")}),
people AS (SELECT customer_id FROM ({SILVER_CUSTOMERS_SQL}) WHERE individual = 'Y'),
days AS (
  SELECT DISTINCT customer_id, txn_date
  FROM (SELECT customer_id, txn_date FROM ({SILVER_TRANSACTIONS_SQL}) UNION ALL SELECT customer_id, txn_date FROM later)
  WHERE customer_id IN (SELECT customer_id FROM people)
), gaps AS (
  SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY customer_id ORDER BY txn_date) AS gap
  FROM days WHERE txn_date BETWEEN DATE '2025-11-20' AND DATE '2026-01-25'
), seen AS (
  SELECT customer_id, max(txn_date) AS last_active_date, max(gap) AS longest_gap_days,
         DATE '2026-01-25' - max(txn_date) AS silent_days
  FROM gaps GROUP BY customer_id
)
SELECT *, silent_days > longest_gap_days AS disengaging,
       customer_id IN (SELECT customer_id FROM days WHERE txn_date > DATE '2026-01-25') AS returned
FROM seen
"""

ORACLES: dict[str, str] = {
    "build_silver_transactions": SILVER_TRANSACTIONS_SQL,
    "build_silver_customers": SILVER_CUSTOMERS_SQL,
    "clean_code_dictionary": CODE_DICTIONARY_SQL,
    "build_category_mart": CATEGORY_MART_SQL,
    "category_spend": CATEGORY_SPEND_SQL,
    "daily_pattern": DAILY_PATTERN_SQL,
    "hourly_pattern": HOURLY_PATTERN_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "top_merchants": TOP_MERCHANTS_SQL,
    "top_locations": TOP_LOCATIONS_SQL,
    "segment_geo": SEGMENT_GEO_SQL,
    "segment_recurring": SEGMENT_RECURRING_SQL,
    "segment_home_merchants": SEGMENT_HOME_MERCHANTS_SQL,
    "segment_home_cities": SEGMENT_HOME_CITIES_SQL,
    "segment_away_merchants": SEGMENT_AWAY_MERCHANTS_SQL,
    "segment_away_cities": SEGMENT_AWAY_CITIES_SQL,
    "transaction_overview": TRANSACTION_OVERVIEW_SQL,
    "amount_summary": AMOUNT_SUMMARY_SQL,
    "amount_buckets": AMOUNT_BUCKETS_SQL,
    "weekday_counts": WEEKDAY_COUNTS_SQL,
    "hourly_volume": HOURLY_VOLUME_SQL,
    "transaction_mix": TRANSACTION_MIX_SQL,
    "customer_activity": CUSTOMER_ACTIVITY_SQL,
    "activity_buckets": ACTIVITY_BUCKETS_SQL,
    "daily_timeline": DAILY_TIMELINE_SQL,
    "top_codes": TOP_CODES_SQL,
    "category_volume": CATEGORY_VOLUME_SQL,
    "weekend_split": WEEKEND_SPLIT_SQL,
    "monthly_volume": MONTHLY_VOLUME_SQL,
    "split_locations": SPLIT_LOCATIONS_SQL,
    "missing_location_rows": MISSING_LOCATION_ROWS_SQL,
    "code_frequency": CODE_FREQUENCY_SQL,
    "normalize_code_labels": NORMALIZE_CODE_LABELS_SQL,
    "customer_overview": CUSTOMER_OVERVIEW_SQL,
    "customer_type_by_gender": CUSTOMER_TYPE_BY_GENDER_SQL,
    "extreme_age_rollup": EXTREME_AGE_ROLLUP_SQL,
    "tenure_months": TENURE_MONTHS_SQL,
    "account_count_stats": ACCOUNT_COUNT_STATS_SQL,
    "primary_flag_share": PRIMARY_FLAG_SHARE_SQL,
    "usage_by_primary_flag": USAGE_BY_PRIMARY_FLAG_SQL,
    "age_validity_counts": AGE_VALIDITY_COUNTS_SQL,
    "customer_spend_features": CUSTOMER_SPEND_FEATURES_SQL,
    "customer_merchant_features": CUSTOMER_MERCHANT_FEATURES_SQL,
    "customer_trend_features": CUSTOMER_TREND_FEATURES_SQL,
    "customer_category_shares": CUSTOMER_CATEGORY_SHARES_SQL,
    "customer_temporal_features": CUSTOMER_TEMPORAL_FEATURES_SQL,
    "customer_demographic_features": CUSTOMER_DEMOGRAPHIC_FEATURES_SQL,
    "build_customer_features": BUILD_CUSTOMER_FEATURES_SQL,
    "segmented_features": SEGMENTED_FEATURES_SQL,
    "segment_sizes": SEGMENT_SIZES_SQL,
    "segment_categories": SEGMENT_CATEGORIES_SQL,
    "segmented_demographics": SEGMENTED_DEMOGRAPHICS_SQL,
    "gender_mix": GENDER_MIX_SQL,
    "segment_profiles": SEGMENT_PROFILES_SQL,
    "headline_totals": HEADLINE_TOTALS_SQL,
    "usage_by_product_count": USAGE_BY_PRODUCT_COUNT_SQL,
    "usage_by_age_group": USAGE_BY_AGE_GROUP_SQL,
    "category_share_by_age": CATEGORY_SHARE_BY_AGE_SQL,
    "flag_penetration": FLAG_PENETRATION_SQL,
    "customer_value_counts": CUSTOMER_VALUE_COUNTS_SQL,
    "holdings_per_customer": HOLDINGS_PER_CUSTOMER_SQL,
    "scope_report_transactions": SCOPE_REPORT_TRANSACTIONS_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "segment_mix_shares": SEGMENT_MIX_SHARES_SQL,
    "segment_scorecard": SEGMENT_SCORECARD_SQL,
    "revenue_at_risk": REVENUE_AT_RISK_SQL,
    "top_distinctive_features": TOP_DISTINCTIVE_FEATURES_SQL,
    "distinctive_feature_counts": DISTINCTIVE_FEATURE_COUNTS_SQL,
    "category_shift_by_age": CATEGORY_SHIFT_BY_AGE_SQL,
    "holdings_by_type": HOLDINGS_BY_TYPE_SQL,
    "customer_numeric_summary": CUSTOMER_NUMERIC_SUMMARY_SQL,
    "load_customer_file": LOAD_CUSTOMER_FILE_SQL,
    "layer_row_counts": LAYER_ROW_COUNTS_SQL,
    "silver_checks": SILVER_CHECKS_SQL,
    "validate_silver": VALIDATE_SILVER_SQL,
    "ingest_export_files": INGEST_EXPORT_FILES_SQL,
    "parse_report": PARSE_REPORT_SQL,
    "extract_code_labels": EXTRACT_CODE_LABELS_SQL,
    "build_code_dictionary": BUILD_CODE_DICTIONARY_SQL,
    "label_coverage": LABEL_COVERAGE_SQL,
    "silhouette_score": SILHOUETTE_SCORE_SQL,
    "davies_bouldin_index": DAVIES_BOULDIN_INDEX_SQL,
    "calinski_harabasz_index": CALINSKI_HARABASZ_INDEX_SQL,
    "box_summaries": BOX_SUMMARIES_SQL,
    "value_histograms": VALUE_HISTOGRAMS_SQL,
    "density_curves": DENSITY_CURVES_SQL,
    "detect_disengaging_customers": DETECT_DISENGAGING_CUSTOMERS_SQL,
    "reconcile_report_totals": RECONCILE_REPORT_TOTALS_SQL,
}
