"""Approximate queries: present values, bounded rank error, monotone, exact elsewhere."""

from customer_value.operators.metrics import customer_metrics
from customer_value.operators.quantiles import rank_of
from customer_value.plans import scoring
from tests.compare import data_dir


def test_quantile_vectors_approx(spark):
    folder = data_dir("sf0.01")
    vec = sorted((r["k"], r["recency"], r["monetary"]) for r in scoring.quantile_vectors_approx(spark, folder).collect())
    assert [k for k, _, _ in vec] == list(range(101))
    metrics = customer_metrics(scoring.read_orders(spark, folder), "2022-09-25").collect()
    for col, pos in (("recency", 1), ("monetary", 2)):
        values = sorted(r[col] for r in metrics if r[col] is not None)
        n = len(values)
        tol = -(-n // 100)
        series = [row[pos] for row in vec]
        assert series == sorted(series)
        for k, v in enumerate(series):
            first, last = values.index(v) + 1, n - values[::-1].index(v)
            target = rank_of(k, n)
            assert first - tol <= target <= last + tol, (col, k)


def test_backfill_approx_matches_exact_outside_scores(spark):
    folder = data_dir("sf0.001")
    exact = {(r["id_customer"], r["meta_created_at"]): r for r in scoring.score_backfill(spark, folder).collect()}
    approx = scoring.score_backfill_approx(spark, folder).collect()
    assert len(approx) == len(exact)
    by_date = {}
    for r in approx:
        e = exact[(r["id_customer"], r["meta_created_at"])]
        assert (r["recency"], r["frequency"], r["monetary"], r["f_score"]) == (
            e["recency"], e["frequency"], e["monetary"], e["f_score"])
        by_date.setdefault(r["meta_created_at"], []).append(r)
    for rows in by_date.values():
        rec = sorted((r["recency"], r["r_score"]) for r in rows)
        assert all(b[1] <= a[1] for a, b in zip(rec, rec[1:]) if b[0] > a[0])
        mon = sorted((r["monetary"], r["m_score"]) for r in rows if r["monetary"] is not None)
        assert all(b[1] >= a[1] for a, b in zip(mon, mon[1:]) if b[0] > a[0])
