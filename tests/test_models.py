"""Tests for iterative algorithms and fitted models against brute force and optimality conditions."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from tallyward.operators import clustering
from tallyward.operators.calibration import rake_weights, shrink_estimates
from tallyward.operators.clustering import assign_clusters, fit_centers
from tallyward.operators.graph import connected_components
from tallyward.operators.regression import fit_logistic, fit_ridge, logistic_probability
from tallyward.plans.broadband import queries as broadband
from tallyward.plans.broadband.service import blocks_served
from tallyward.plans.housing import queries as housing
from tallyward.plans.schools import queries as schools
from tallyward.plans.statements import render_statement
from tallyward.sources.store import StoredTable
from tests.support import assert_rows_equal, run_sql, table


def query_to_pandas(sql: str, input_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql, input_dir)
    return pd.DataFrame(rows, columns=columns)


def query_ethnic_shares(input_dir: str, condition: str = "true") -> pd.DataFrame:
    share_exprs = ", ".join(
        f"sum(if(ethnic = {code}, enr_total, 0)) / sum(enr_total) AS s{code}"
        for code in range(10)
    )
    return query_to_pandas(
        f"SELECT file_year, cds_code, {share_exprs} FROM enrollment"
        f" WHERE enr_total > 0 AND {condition} GROUP BY ALL",
        input_dir,
    )


def fit_ridge_by_least_squares(features, label, weight, penalty) -> np.ndarray:
    scale = np.sqrt(weight / weight.sum())
    design_matrix = np.vstack(
        [
            np.insert(features, 0, 1, axis=1) * scale[:, None],
            math.sqrt(penalty) * np.eye(features.shape[1] + 1)[1:],
        ]
    )
    return np.linalg.lstsq(
        design_matrix, np.concatenate([label * scale, np.zeros(features.shape[1])])
    )[0]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    node_ids = random.Random(2).sample(range(10**6), 5000)
    components = [node_ids[:3000], node_ids[3000:4900], node_ids[4900:]]
    edges = [
        *zip(components[0], components[0][1:]),
        *[(components[1][0], node) for node in components[1]],
    ]
    edges += zip(components[2], components[2][1:] + components[2][:1])
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "400")
    labels = connected_components(
        table(small_batch_session, "a int, b int", *edges * 2).repartition(5)
    ).toPandas()
    assert sorted(labels.groupby("component")["node"].apply(sorted)) == sorted(
        map(sorted, components)
    )


def test_raking_rejects_inconsistent_or_missing_targets(spark):
    df = table(spark, "a int, b int, w int", (1, 1, 1), (2, 2, 1))
    margins = {
        "a": table(spark, "a int, target int", (1, 5), (2, 5)),
        "b": table(spark, "b int, target int", (1, 2), (2, 8)),
    }
    with pytest.raises(ValueError, match="cannot all be met"):
        rake_weights(df, "w", margins, max_iterations=50)
    with pytest.raises(ValueError, match="positive targets"):
        rake_weights(df, "w", {"a": margins["a"].where("a = 1")})


def test_shrinkage_matches_closed_form_solution(spark):
    rows = [
        *[("spread", value, 1.0) for value in (2.0, 4.0, 6.0)],
        ("spread", math.inf, None),
        ("spread", 9.0, 0.0),
        ("alike", 1.0, 5.0),
        ("alike", 3.0, 5.0),
        ("single", 7.0, 1.0),
        ("none", None, None),
    ]
    shrunk = shrink_estimates(
        table(spark, "g string, v double, se double", *rows), ["g"], "v", "se"
    )
    assert_rows_equal(
        shrunk.select("g", "informative", "pooled", "smoothed"),
        [
            *[("spread", True, 4.0, value) for value in (2.5, 4.0, 5.5)],
            *[("spread", False, 4.0, 4.0)] * 2,
            *[("alike", True, 2.0, 2.0)] * 2,
            ("single", True, 7.0, 7.0),
            ("none", False, None, None),
        ],
    )


def pool_by_newtons_method(
    values: pd.Series, variances: pd.Series
) -> tuple[float, float]:
    between_variance = 0.0
    while True:
        weights = 1 / (variances + between_variance)
        mean = np.average(values, weights=weights)
        excess_dispersion = weights @ (values - mean) ** 2 - (len(values) - 1)
        if excess_dispersion < 1e-12:
            return float(mean), float(between_variance)
        between_variance += excess_dispersion / (weights**2 @ (values - mean) ** 2)


def test_ridge_matches_least_squares_reference_per_group(spark):
    data = np.random.default_rng(4).random((90, 4))
    groups = np.arange(90) // 89
    df = table(
        spark,
        "g int, a double, b double, y double, w double",
        *[(int(g), *row) for g, row in zip(groups, data.tolist())],
    )
    for group, coefficients in fit_ridge(
        df, ["g"], ["a", "b"], "y", "w", 0.01
    ).collect():
        group_data = data[groups == group]
        assert coefficients == pytest.approx(
            fit_ridge_by_least_squares(
                group_data[:, :2], group_data[:, 2], group_data[:, 3], 0.01
            )
        )


def test_absenteeism_regression_matches_reference_fit(spark, rough_dir):
    rates = query_to_pandas(
        "SELECT academic_year, cds_code, sum(eligible_count) AS eligible,"
        " sum(absent_count) / eligible AS rate"
        f" FROM ({render_statement('absenteeism_panel')}) WHERE reporting_category = 'TA'"
        " AND eligible_count + absent_count IS NOT NULL GROUP BY 1, 2 HAVING eligible > 0",
        rough_dir,
    ).merge(query_ethnic_shares(rough_dir))
    expected = []
    same_year = rates["file_year"].astype(str) == rates["academic_year"].str[:4]
    for _, year_rates in rates[same_year].groupby("academic_year"):
        shares = year_rates.filter(regex=r"^s\d").to_numpy()
        model = fit_ridge_by_least_squares(
            shares,
            year_rates["rate"].to_numpy(),
            year_rates["eligible"].to_numpy(),
            0.001,
        )
        fitted = year_rates.iloc[:, :4].assign(fitted=model[0] + shares @ model[1:])
        expected += fitted.itertuples(index=False)
    assert_rows_equal(schools.absenteeism_regression(spark, rough_dir), expected)


def test_propensity_model_minimizes_regularized_loss(spark, rough_dir, tmp_path):
    predictions = housing.doubled_up_propensity(
        spark, rough_dir, str(tmp_path)
    ).toPandas()
    observed = query_to_pandas(
        "SELECT race_comb, CASE WHEN age < 5 THEN 'under_5' WHEN age < 18 THEN '5_to_17'"
        " WHEN age < 65 THEN '18_to_64' ELSE '65_and_up' END AS age_band,"
        " (ownershp = 2)::INT AS renter, (numprec / 2 > bedrooms - 1)::INT AS overcrowded,"
        " count(*) AS sample_size, sum(perwt) AS w, sum(z) AS z"
        f" FROM ({render_statement('weighted_persons')}) WHERE perwt > 0 AND z IS NOT NULL GROUP BY ALL",
        rough_dir,
    )
    cells = observed.merge(predictions)
    assert len(cells) == len(observed) == len(predictions)
    assert cells["observed_share"].to_numpy() == pytest.approx(
        (cells["z"] / cells["w"]).to_numpy()
    )
    model = pd.Series(
        dict(
            StoredTable(spark, f"{tmp_path}/models/doubled_up_propensity")
            .read()
            .collect()
        )
    )
    design_matrix = (
        pd.get_dummies(cells, prefix_sep="=")
        .assign(intercept=1)[model.index]
        .astype(float)
    )
    assert cells["probability"].to_numpy() == pytest.approx(
        1 / (1 + np.exp(-design_matrix @ model)).to_numpy()
    )
    gradient = (
        design_matrix.T
        @ (cells["w"] * cells["probability"] - cells["z"])
        / cells["w"].sum()
    )
    assert (
        gradient + 0.001 * model.mask(model.index == "intercept", 0)
    ).abs().max() < 1e-10


@pytest.mark.parametrize("label", [0, 1])
def test_logistic_probability_equals_label_when_labels_are_constant(spark, label):
    df = table(spark, "a int, y int, w int", (0, label, 1), (1, label, 3))
    model = fit_logistic(df, ["a"], "y", "w", 0.01)
    assert_rows_equal(
        df.select(logistic_probability(model, ["a"])), [(float(label),)] * 2
    )


def test_outliers_form_separate_cluster_regardless_of_partitioning(spark):
    inliers = spark.range(30_000).selectExpr(
        "id % 2 + sin(id) / 100 AS x", "cos(id) / 100 AS y"
    )
    points = inliers.union(
        table(spark, "x double, y double", (50.0, 50.0), (50.0, 52.0))
    )
    centers = fit_centers(points, "xy", 3)
    assert np.array(sorted(centers.tolist())) == pytest.approx(
        np.array([[0, 0], [1, 0], [50, 51]]), abs=0.003
    )
    assert (fit_centers(points.repartition(7), "xy", 3) == centers).all()


def test_empty_cluster_is_reinitialized_at_distant_point(spark, monkeypatch):
    poor_initial_centers = np.array(
        [[[0.0], [99.0], [98.0]]] * clustering.NUM_INITIALIZATIONS
    )
    monkeypatch.setattr(clustering, "_seeds", lambda *_: poor_initial_centers)
    points = table(spark, "x double", *[(x,) for x in (0.0, 1.0, 10.0, 11.0, 20.0)])
    assert sorted(fit_centers(points, "x", 3).ravel()) == [0.5, 10.5, 20]


def test_fewer_distinct_points_than_clusters(spark):
    points = table(spark, "x double", (1.0,), (1.0,), (-2.0,))
    assigned = assign_clusters(points, "x", fit_centers(points, "x", 6)).collect()
    assert {row.cluster_no for row in assigned} == {0, 1}
    assert {row.center_distance for row in assigned} == {0}


def test_school_clusters_converge_to_good_local_optimum(spark, rough_dir):
    shares = query_ethnic_shares(rough_dir, "ethnic BETWEEN 0 AND 9")
    clustered = (
        schools.school_composition_clusters(spark, rough_dir).toPandas().merge(shares)
    )
    assert len(clustered) == len(shares)
    points = clustered.filter(regex=r"^s\d").to_numpy()
    labels = clustered["cluster_no"].to_numpy()

    def compute_center_distances(assignments: np.ndarray) -> np.ndarray:
        centers = np.array(
            [
                points[assignments == label].mean(axis=0)
                for label in np.unique(assignments)
            ]
        )
        return np.linalg.norm(points[:, None] - centers, axis=2)

    def compute_baseline_inertia(seed: int) -> float:
        assignments = np.random.default_rng(seed).integers(0, 6, len(points))
        for _ in range(30):
            assignments = compute_center_distances(assignments).argmin(axis=1)
        return (compute_center_distances(assignments).min(axis=1) ** 2).sum()

    distances = compute_center_distances(labels)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert set(labels) == set(range(6))
    assert clustered["center_distance"].to_numpy() == pytest.approx(
        assigned_distances, abs=0.0021
    )
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.0041
    assert (assigned_distances**2).sum() <= 1.05 * min(
        map(compute_baseline_inertia, range(20))
    )


def test_approximate_speed_is_close_to_exact_mean(spark, rough_dir):
    exact = query_to_pandas(
        "SELECT cd_code, sum(area * max_ad_dn) / sum(area) AS mean, max(max_ad_dn) AS top"
        f" FROM ({render_statement('overlay_pieces')}) WHERE NOT isnan(max_ad_dn)"
        " GROUP BY 1 HAVING sum(area) > 1e6",
        rough_dir,
    )
    estimates = broadband.approx_district_broadband(spark, rough_dir).toPandas()
    assert sorted(estimates["cd_code"]) == sorted(
        query_to_pandas("SELECT DISTINCT cd_code FROM districts", rough_dir)["cd_code"]
    )
    joined = exact.merge(estimates)
    assert len(joined) > 20
    assert (
        (joined["avg_dn_estimate"] - joined["mean"]).abs() <= 0.02 * joined["top"]
    ).all()


def test_approximate_block_counts_are_within_tolerance_and_ignore_duplicates(spark):
    offers = spark.range(300_000).selectExpr(
        "'fixed' AS layer_name",
        "IF(id < 100, NULL, 'dsl') AS technology",
        "string(id % 200000) AS block_code",
    )
    counts, counts_with_duplicates = (
        {
            (row.is_total, row.technology): row.block_estimate
            for row in blocks_served(df).collect()
        }
        for df in (offers, offers.union(offers.repartition(2)))
    )
    assert counts == pytest.approx(
        {(False, None): 100, (False, "dsl"): 200_000, (True, None): 200_000}, rel=0.03
    )
    assert counts_with_duplicates == counts
