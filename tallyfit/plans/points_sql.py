"""DuckDB reference queries for ``tallyfit.plans.points``, excluding the randomised queries."""

FINITE_PREDICATE = "isfinite(x1) AND isfinite(x2)"

VECTORS_WITH_BIAS = """
SELECT example_id, list_prepend(1::DOUBLE, features) AS features
FROM wide_examples
WHERE len(features) = 16 AND len(list_filter(features, lambda x: isfinite(x))) = 16
"""

QUADRATIC_FEATURES = f"""
SELECT example_id, run_id, 1::DOUBLE AS z0, x1 AS z1, x2 AS z2,
    x1 * x2 AS z3, x1 * x1 AS z4, x2 * x2 AS z5
FROM ring_examples WHERE {FINITE_PREDICATE}
"""

LINES_THROUGH_POINTS = """
SELECT run_id, w0, w1, w2, degenerate
FROM line_runs LEFT JOIN (
    SELECT run_id, py * qx - px * qy AS w0, qy - py AS w1, px - qx AS w2,
        px = qx AND py = qy AS degenerate
    FROM line_runs WHERE isfinite(px) AND isfinite(py) AND isfinite(qx) AND isfinite(qy)
) USING (run_id)
"""

RADIAL_LABELS = f"""
SELECT example_id, run_id, sign(x1 * x1 + x2 * x2 - 0.6::DOUBLE)::INT AS label,
    CASE WHEN y IN (1, -1) THEN y <> label END AS differs
FROM ring_examples WHERE {FINITE_PREDICATE}
"""
