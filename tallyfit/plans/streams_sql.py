"""DuckDB batch reference queries for the final results of ``tallyfit.plans.streams``."""

from tallyfit.plans.baskets_sql import LINES_CTE
from tallyfit.plans.models_sql import SCORED_CTE
from tallyfit.plans.statistics_sql import COINS_CTE
from tallyfit.plans.text_sql import ALLOWED_INITIALS_SQL, TOKENS_CTE

HOURLY_INITIAL_COUNTS = f"""
WITH {TOKENS_CTE}
SELECT date_trunc('hour', logged_at) AS hour_start, initial, count(*) AS n
FROM tokens WHERE logged_at IS NOT NULL AND initial IN {ALLOWED_INITIALS_SQL} GROUP BY 1, 2
"""

WORD_TOTALS = f"""
WITH {TOKENS_CTE}
SELECT lower(word) AS word, count(*) AS n,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM tokens GROUP BY 1
"""

INGESTED_LINES = f"""
WITH {LINES_CTE}
SELECT DISTINCT line_id, status, txn_id, len(items)::INT AS n_items
FROM (FROM baskets UNION ALL BY NAME FROM lines WHERE status = 'malformed')
"""

DAILY_TOP_PAIRS = f"""
WITH {LINES_CTE}
SELECT logged_at::DATE AS log_date, item_a, item_b, count(*) AS n
FROM pairs WHERE delivery = 1 AND logged_at IS NOT NULL GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY log_date ORDER BY n DESC, item_a DESC, item_b DESC) = 1
"""

SERIES_RATES = f"""
WITH {COINS_CTE}
SELECT series_id, count(*) AS n_coins, sum(n)::BIGINT AS n_tosses,
    arg_min(rate, coin_id) AS v_first, min(rate) AS v_min, avg(rate) AS v_mean
FROM coins GROUP BY 1
"""

DAILY_MODEL_ERRORS = f"""
WITH {SCORED_CTE}
SELECT run_id, logged_at::DATE AS log_date, model_id,
    count(*) AS n, sum(wrong)::BIGINT AS n_wrong, avg(wrong) AS error
FROM judged WHERE is_current AND logged_at IS NOT NULL GROUP BY 1, 2, 3
"""
