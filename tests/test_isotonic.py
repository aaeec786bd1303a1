import random
from fractions import Fraction

import pytest

from caliper.operators.isotonic import isotonic_runs, recalibrated


def least_squares(points):
    """Isotonic fit by the max-min formula over exact fractions: score -> fitted value."""
    scores = sorted({s for s, _ in points})
    n = [sum(1 for s, _ in points if s == x) for x in scores]
    pos = [sum(y for s, y in points if s == x) for x in scores]
    mean = lambda a, b: Fraction(sum(pos[a:b + 1]), sum(n[a:b + 1]))
    return {scores[i]: max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1)) for i in range(len(scores))}


def points(kind):
    rng = random.Random(kind)
    if kind == "falling":  # every score violates the order, so all ranges become one block
        return [(i / 60, int(i < 30)) for i in range(60)]
    if kind == "rising":
        return [(i / 60, int(i >= 30)) for i in range(60)]
    return [(round(rng.random(), 2), int(rng.random() < 0.4)) for _ in range(150)]


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_runs_equal_the_least_squares_fit_on_any_partitioning(spark, ranges):
    groups = {k: points(k) for k in ("falling", "rising", "ties")}
    rows = spark.createDataFrame([(g, s, y) for g, p in groups.items() for s, y in p], "g string, y_score double, label int")
    runs = isotonic_runs(rows.repartition(5), ["g"], ranges=ranges).collect()
    for g, p in groups.items():
        fit = least_squares(p)
        found = sorted((r for r in runs if r.g == g), key=lambda r: r.score_from)
        assert len(found) == len(set(fit.values()))
        assert sum(r.n for r in found) == len(p) and sum(r.positives for r in found) == sum(y for _, y in p)
        for r in found:
            inside = [v for s, v in fit.items() if r.score_from <= s <= r.score_to]
            assert set(inside) == {Fraction(r.positives, r.n)} and r.calibrated == r.positives / r.n
        assert all(a.calibrated < b.calibrated for a, b in zip(found, found[1:]))


def test_recalibrated_scores_follow_the_runs(spark):
    runs = spark.createDataFrame([("a", 0.2, 0.3, 0.1), ("a", 0.30001, 0.5, 0.4), ("a", 0.7, 0.7, 0.9)],
                                 "g string, score_from double, score_to double, calibrated double")
    asked = [("a", 0.0, 0.1), ("a", 0.2, 0.1), ("a", 0.3, 0.1), ("a", 0.30001, 0.4), ("a", 0.6, 0.4), ("a", 0.7, 0.9),
             ("a", 7.0, 0.9), ("a", None, None), ("b", 0.5, None)]
    rows = spark.createDataFrame(asked, "g string, y_score double, expected double")
    got = recalibrated(rows, runs, ["g"]).collect()
    assert len(got) == len(asked) and [r for r in got if r.calibrated != r.expected] == []


def test_no_rows_give_no_runs(spark):
    assert isotonic_runs(spark.createDataFrame([], "g string, y_score double, label int"), ["g"]).isEmpty()


def test_stored_table_covers_all_scored_outcomes(spark, sf001):
    from caliper.plans.monitoring import model_version_metrics, score_recalibration

    runs = {}
    for r in score_recalibration(spark, sf001).orderBy("score_from").collect():
        runs.setdefault(r.model_version, []).append(r)
    for m in model_version_metrics(spark, sf001).collect():
        mine = runs.pop(m.model_version)
        assert (sum(r.n for r in mine), sum(r.positives for r in mine)) == (m.n, m.positives)
        assert all(a.score_to < b.score_from and a.calibrated < b.calibrated for a, b in zip(mine, mine[1:]))
    assert not runs
