"""DuckDB reference queries for ``tallyfit.plans.statistics``, excluding random coin selection."""

COINS_CTE = """coins AS (
    SELECT series_id, coin_id, count(DISTINCT toss_id) AS n,
        count(DISTINCT toss_id) FILTER (heads) AS n_heads, n_heads / n AS rate
    FROM tosses WHERE heads IS NOT NULL GROUP BY 1, 2
), picked AS (
    SELECT 'first' AS pick, * FROM coins
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY coin_id) = 1
    UNION ALL
    SELECT 'min', * FROM coins
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY rate, coin_id) = 1
    UNION ALL
    SELECT 'all', * FROM coins
), ranges AS (
    SELECT pick, count(*) AS size, avg(rate) AS mu, min(rate) = max(rate) AS is_flat,
        if(is_flat, 0, stddev_pop(rate)) AS sigma,
        min(rate) - if(is_flat, 0.5, 0) AS low, max(rate) + if(is_flat, 0.5, 0) AS high
    FROM picked GROUP BY 1
)"""

_MATRIX_CTE = """matrix AS (
    SELECT hypothesis, target_id, len(h.labels)::INT AS n_labels,
        len(list_filter(list_zip(h.labels, t.labels), lambda p: p[1] = p[2]))::INT AS matches
    FROM hypotheses h JOIN target_vectors t ON len(h.labels) = len(t.labels)
)"""

SUCCESS_RATES = f"WITH {COINS_CTE} FROM coins"

FIRST_COINS = f"""
WITH {COINS_CTE}
SELECT series_id, coin_id AS first_coin, rate AS v_first FROM picked WHERE pick = 'first'
"""

LOWEST_COINS = f"""
WITH {COINS_CTE} SELECT series_id, coin_id AS min_coin, rate AS v_min FROM picked WHERE pick = 'min'
"""

DENSITY_HISTOGRAMS = f"""
WITH {COINS_CTE}, bins AS (
    SELECT *, low + bin * width AS lower_edge, low + (bin + 1) * width AS upper_edge
    FROM (SELECT *, (high - low) / 11 AS width, unnest(range(11))::INT AS bin FROM ranges)
)
SELECT bins.pick, bin, lower_edge, upper_edge, count(rate) AS n,
    count(rate) / (size * width) AS density
FROM bins LEFT JOIN picked ON picked.pick = bins.pick
    AND rate >= lower_edge - 1e-12 AND (bin = 10 OR rate < upper_edge - 1e-12)
GROUP BY 1, 2, 3, 4, size, width
"""

NORMAL_CURVES = f"""
WITH {COINS_CTE}
SELECT pick, point_no, mu, sigma, low + (high - low) * (1.1 * point_no / 99 - 0.05) AS x,
    exp(-pow((x - mu) / nullif(sigma, 0), 2) / 2) / (sigma * sqrt(2 * pi())) AS density
FROM (SELECT *, unnest(range(100))::INT AS point_no FROM ranges)
"""

HOEFFDING_CHECK = f"""
WITH {COINS_CTE}
SELECT pick, epsilon_pct, count(*) AS n_coins,
    count(*) FILTER (abs(100 * n_heads - 50 * n) > epsilon_pct * n) AS n_beyond,
    n_beyond / n_coins AS observed, avg(2 * exp(-2 * pow(epsilon_pct / 100, 2) * n)) AS bound,
    observed <= bound AS holds
FROM (SELECT *, unnest([5, 15, 25, 35, 45]) AS epsilon_pct FROM picked) GROUP BY 1, 2
"""

MOST_DEVIANT_COINS = f"""
WITH {COINS_CTE}, deviations AS (
    SELECT *, count(*) OVER (PARTITION BY series_id) AS n_coins,
        (2 * n_heads - n) * (2 * n_heads - n) / (4 * n) AS deviation
    FROM coins
)
SELECT series_id, n_coins, coin_id, n, rate, least(1, 2 * exp(-2 * deviation)) AS coin_bound,
    least(1, n_coins * coin_bound) AS series_bound, series_bound < 0.05 AS biased
FROM deviations
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY deviation DESC, coin_id) = 1
"""

CONDITIONAL_PROBABILITIES = """
SELECT bag_id, count(*) AS n, avg(first_black::INT) AS p_first,
    avg((first_black AND second_black)::INT) AS p_both,
    p_both / nullif(p_first, 0) AS p_second_given_first
FROM bag_draws WHERE first_black IS NOT NULL AND second_black IS NOT NULL GROUP BY 1
"""

# p_any sums the probabilities that each of the 1,000 samples is the first with zero hits.
ZERO_HIT_PROBABILITIES = """
SELECT *, list_sum(list_transform(range(1000), lambda k: p_none * pow(1 - p_none, k))) AS p_any
FROM (
    SELECT bag_id, count(*) AS n, avg(first_black::INT) AS mu, pow(1 - mu, 10) AS p_none
    FROM bag_draws WHERE first_black IS NOT NULL GROUP BY 1
)
"""

AGREEMENT_MATRIX = f"WITH {_MATRIX_CTE} FROM matrix"

AGREEMENT_SCORES = f"""
WITH {_MATRIX_CTE}
SELECT hypothesis, count(target_id) AS n_targets, coalesce(sum(matches), 0)::BIGINT AS score
FROM hypotheses LEFT JOIN matrix USING (hypothesis) WHERE labels IS NOT NULL GROUP BY 1
"""

AGREEMENT_LEVELS = f"""
WITH {_MATRIX_CTE}, levels AS (
    SELECT hypothesis, unnest(range(len(labels) + 1))::INT AS matches FROM hypotheses
)
SELECT hypothesis, matches, count(target_id) AS n_targets,
    (sum(matches * count(target_id)) OVER (PARTITION BY hypothesis))::BIGINT AS score
FROM levels LEFT JOIN matrix USING (hypothesis, matches) GROUP BY 1, 2
"""

BEST_HYPOTHESES = f"""
WITH {_MATRIX_CTE}, best AS (
    FROM matrix QUALIFY matches = max(matches) OVER (PARTITION BY target_id)
)
SELECT target_id, min(hypothesis) AS hypothesis, matches, count(hypothesis) AS n_best
FROM target_vectors LEFT JOIN best USING (target_id) GROUP BY target_id, matches
"""
