"""DuckDB reference queries for ``tallyfit.plans.models``."""

from tallyfit.plans.points_sql import FINITE_PREDICATE

SCORED_CTE = f"""models AS (
    SELECT model_id, run_id, weights[1] AS w0, weights[2] AS w1, weights[3] AS w2,
        model_id = max(model_id) OVER (PARTITION BY run_id) AS is_current
    FROM stored_models
    WHERE len(weights) = 3 AND len(list_filter(weights, lambda w: isfinite(w))) = 3
), points AS (
    FROM line_examples WHERE {FINITE_PREDICATE}
), scored AS (
    SELECT *, w0 + w1 * x1 + w2 * x2 AS score FROM points JOIN models USING (run_id)
), judged AS (
    SELECT *, (NOT y * score > 0)::INT AS wrong FROM scored WHERE y IN (1, -1)
), errors AS (
    SELECT model_id, phase, run_id, is_current,
        count(*) AS n, sum(wrong)::BIGINT AS n_wrong, avg(wrong) AS error
    FROM judged WHERE phase IN ('train', 'test') GROUP BY 1, 2, 3, 4
), means AS (
    SELECT run_id, count(*) AS n_models, avg(w0) AS w0, avg(w1) AS w1, avg(w2) AS w2
    FROM models GROUP BY 1
)"""

RING_PREDICTIONS = f"""
SELECT example_id,
    -1 - 0.05 * x1 + 0.08 * x2 + 0.13 * (x1 * x2) + 1.5 * (x1 * x1) + 1.5 * (x2 * x2) AS score,
    sign(score)::INT AS prediction
FROM ring_examples WHERE {FINITE_PREDICATE}
"""

CURRENT_PREDICTIONS = f"""
WITH {SCORED_CTE}
SELECT example_id, run_id, model_id, score, sign(score)::INT AS prediction
FROM scored WHERE is_current
"""

CLASSIFICATION_ERRORS = f"WITH {SCORED_CTE} SELECT * EXCLUDE is_current FROM errors"

MEAN_TEST_ERRORS = f"""
WITH {SCORED_CTE}
SELECT train_size, count(*) AS n_runs, sum(n)::BIGINT AS n_test,
    avg(error) AS avg_error, sum(n_wrong) / sum(n) AS pooled_error
FROM errors LEFT JOIN line_runs USING (run_id) WHERE is_current AND phase = 'test' GROUP BY 1
"""

MEAN_WEIGHTS = f"WITH {SCORED_CTE} FROM means"

AVERAGED_MODEL_ERRORS = f"""
WITH {SCORED_CTE}, averaged AS (
    SELECT run_id, count(*) AS n, avg((NOT y * (w0 + w1 * x1 + w2 * x2) > 0)::INT) AS error
    FROM points JOIN means USING (run_id) WHERE phase = 'test' AND y IN (1, -1) GROUP BY 1
), members AS (
    SELECT run_id, avg(error) AS error FROM errors WHERE phase = 'test' GROUP BY 1
)
SELECT means.*, coalesce(n, 0) AS n_test,
    averaged.error AS averaged_error, members.error AS member_error
FROM means LEFT JOIN averaged USING (run_id) LEFT JOIN members USING (run_id)
"""

NOISY_ERROR_RATES = f"""
WITH {SCORED_CTE}, compared AS (
    SELECT run_id, y, sign(score) AS h,
        sign((py * qx - px * qy) + (qy - py) * x1 + (px - qx) * x2) AS f
    FROM judged JOIN line_runs USING (run_id)
    WHERE is_current AND isfinite(px) AND isfinite(py) AND isfinite(qx) AND isfinite(qy)
)
SELECT run_id, count(*) AS n, avg((h <> f)::INT) AS mu, avg((y = f)::INT) AS fidelity,
    mu * fidelity + (1 - mu) * (1 - fidelity) AS predicted_error,
    avg((h <> y)::INT) AS observed_error
FROM compared WHERE f <> 0 GROUP BY 1
"""

CHOSEN_MODELS = f"""
WITH {SCORED_CTE}, chosen AS (
    SELECT run_id, model_id, count(*) OVER (PARTITION BY run_id) AS n_models,
        n AS n_train, error AS e_in
    FROM errors WHERE phase = 'train'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY n_wrong, model_id) = 1
)
SELECT chosen.*, error AS e_out, sqrt(ln(2 * n_models / 0.05::DOUBLE) / (2 * n_train)) AS epsilon,
    abs(e_out - e_in) <= epsilon AS within_bound
FROM chosen LEFT JOIN errors ON errors.model_id = chosen.model_id AND phase = 'test'
"""

MODEL_AGREEMENT = f"""
WITH {SCORED_CTE}
SELECT a.model_id AS model_a, b.model_id AS model_b, a.run_id, count(*) AS n,
    count(*) FILTER (sign(a.score) = sign(b.score)) AS n_agree, n_agree / n AS agreement
FROM scored a JOIN scored b ON a.example_id = b.example_id AND a.model_id < b.model_id
GROUP BY 1, 2, 3
"""

# All the margins that approx_margin_quantiles summarises.
SORTED_MARGINS = f"""
WITH {SCORED_CTE}
SELECT phase, list_sort(list(y * score / sqrt(w1 * w1 + w2 * w2))) AS margins
FROM judged WHERE is_current AND phase IN ('train', 'test') AND (w1 <> 0 OR w2 <> 0) GROUP BY 1
"""

# The exact errors that sampled_error_estimate estimates.
POOLED_ERRORS = f"""
WITH {SCORED_CTE}
SELECT phase, sum(n)::BIGINT AS n, sum(n_wrong) / sum(n) AS error
FROM errors WHERE is_current GROUP BY 1
"""
