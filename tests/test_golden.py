"""Golden values: published results that can be rebuilt from counts alone, and small edge cases."""

import pytest
from pyspark.sql import functions as F

from caliper.functions.stats import kl_bernoulli
from caliper.operators import fairness, metrics, preprocess, retrieval
from caliper.operators.split import split_sizes


def _expand(spark):
    # per smoking group: (tn, fp, fn, tp) counts of 2,000 test predictions
    cells = {0: (845, 462, 133, 141), 1: (144, 180, 24, 71)}
    rows = []
    for g, (tn, fp, fn, tp) in cells.items():
        for y, p, k in ((0, 0, tn), (0, 1, fp), (1, 0, fn), (1, 1, tp)):
            rows += [(g, y, p)] * k
    return spark.createDataFrame(rows, "smoker int, label int, y_pred int")


def test_confusion_f1_and_fairness_golden(spark):
    df = _expand(spark)
    c = df.agg(*metrics.confusion_aggs()).collect()[0]
    assert [[c["tn"], c["fp"]], [c["fn"], c["tp"]]] == [[989, 642], [157, 212]]
    f1 = df.agg(*metrics.confusion_aggs()).select(metrics.f1()).collect()[0][0]
    assert f1 == pytest.approx(0.3466884709730172, abs=1e-12)
    rep = fairness.two_group_report(fairness.group_rates(df, [], "smoker", groups=[0, 1]), [], "smoker").collect()[0]
    assert rep["positive_rate_smoker_0"] == pytest.approx(0.38140417457305503, abs=1e-12)
    assert rep["positive_rate_smoker_1"] == pytest.approx(0.5990453460620525, abs=1e-12)
    assert rep["tpr_smoker_0"] == pytest.approx(0.5145985401459854, abs=1e-12)
    assert rep["tpr_smoker_1"] == pytest.approx(0.7473684210526316, abs=1e-12)
    assert rep["demographic_parity_diff"] == pytest.approx(0.21764117148899748, abs=1e-12)
    assert rep["equal_opportunity_diff"] == pytest.approx(0.2327698809066462, abs=1e-12)


def test_label_kl_and_split_golden(spark):
    kl = spark.range(1).select(kl_bernoulli(F.lit(0.277), F.lit(0.1847))).collect()[0][0]
    assert kl == pytest.approx(0.025397615206251334, abs=1e-15)
    n_train, n_test, quotas = split_sizes({0: 10000 - 1847, 1: 1847})
    assert (n_train, n_test) == (8000, 2000) and 1847 - quotas[1] == 369


def test_retrieval_metrics_golden(spark):
    # truth {t, t+20, t+40} per question and the retrieved ids of the published run; questions 21-30 repeat 1-10
    t = [7, 14, 1, 8, 15, 2, 9, 16, 3, 10, 17, 4, 11, 18, 5, 12, 19, 6, 13, 20]
    got = [[47, 127, 287], [34, 274, 114], [1, 81, 241], [8, 88, 248], [255, 95, 15], [2, 82, 242], [49, 209, 289],
           [56, 136, 216], [63, 143, 223], [50, 130, 290], [257, 177, 17], [264, 104, 24], [31, 271, 111], [98, 258, 18],
           [65, 145, 225], [72, 152, 232], [239, 79, 159], [66, 146, 226], [33, 273, 113], [280, 40, 120]]
    q = [(i + 1, f"{t[i % 20]} {t[i % 20] + 20} {t[i % 20] + 40}") for i in range(30)]
    lists = spark.createDataFrame([(i + 1, got[i % 20]) for i in range(30)], "q_id long, top_ids array<bigint>")
    scored = retrieval.score_lists(spark.createDataFrame(q, "q_id long, gt_doc_ids string"), lists)
    m = scored.agg(F.avg("_recall"), F.avg("_exact")).collect()[0]
    assert m[0] == pytest.approx(24 / 90, abs=1e-15) and m[1] == 0.0


def test_median_fill_and_scaling_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0), (None, 5.0)], "x double, c double")
    med = {r["feature"]: r["median"] for r in preprocess.medians(df, ["x", "c"]).collect()}
    assert med == {"x": 2.5, "c": 5.0}
    params = {r["term"]: r for r in preprocess.fit_preprocessing(df, ["x", "c"]).collect()}
    z = preprocess.standardize(df, spark.createDataFrame(list(params.values())), ["x", "c"]).collect()
    sc = preprocess.scaling(spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 4.0)], "x double"), ["x"]).collect()[0]
    assert sc["std"] == pytest.approx(1.118033988749895, abs=1e-15)
    assert params["c"]["scale"] == 1.0 and all(r["z_c"] == 0.0 for r in z)


def test_f1_zero_and_empty_group(spark):
    df = spark.createDataFrame([(0, 0, 0), (0, 0, 0), (0, 1, 0)], "smoker int, label int, y_pred int")
    assert df.agg(*metrics.confusion_aggs()).select(metrics.f1()).collect()[0][0] == 0.0
    rep = fairness.two_group_report(fairness.group_rates(df, [], "smoker", groups=[0, 1]), [], "smoker").collect()[0]
    assert rep["n_smoker_1"] == 0 and rep["positive_rate_smoker_1"] == 0.0 and rep["tpr_smoker_1"] == 0.0
    assert rep["tpr_smoker_0"] == 0.0
