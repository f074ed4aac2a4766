"""Models checked on held-out rows; sketches checked against exact answers."""

from pyspark.sql import functions as F

from microlake.plans import enrolments
from microlake.plans.lake import lake_table


def _newton_logistic(x, y, reg):
    """Minimize mean log loss + reg/2 * |w|^2 (intercept unpenalized) by Newton steps."""
    import numpy as np

    n, d = x.shape
    a = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(d + 1)
    pen = np.full(d + 1, reg)
    pen[0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ beta))
        grad = a.T @ (p - y) / n + pen * beta
        hess = (a.T * (p * (1 - p))) @ a / n + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def test_approx_distinct_students_within_5_percent(spark, data_dir):
    for lake in ("sf0.01", "odd"):
        path = f"{data_dir}/{lake}"
        est = dict(enrolments.approx_distinct_students_by_state(spark, path).collect())
        exact = dict(
            lake_table(spark, path, "census_students")
            .join(lake_table(spark, path, "institutions"), "CO_IES")
            .groupBy("SG_UF")
            .agg(F.count_distinct("ID_ALUNO"))
            .collect()
        )
        assert est.keys() == exact.keys()
        for k, v in exact.items():
            assert abs(est[k] - v) <= 0.05 * v, (k, est[k], v)
