"""Analysis tests: hand-computed peaks and brute-force checks of results SQL cannot express."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from loadcube.analysis import calibration, classification, clustering, peaks, sampling
from loadcube.queries.models import jobs as models
from loadcube.queries.totals import jobs as totals
from tests.helpers import NULL, read_table, rows

LOADS_SCHEMA = "place string, ts timestamp, value double"


def hour(n: int) -> str:
    return f"2012-01-01 {n:02d}:00"


def test_coincident_peak_contribution_is_zero_when_peak_hour_is_missing(frame):
    data = [("a", hour(0), 5.0), ("a", hour(1), 2.0), ("b", hour(1), 3.0 + 1e-10)]
    loads = frame(LOADS_SCHEMA, *data).withColumn("state", lit("s"))
    assert rows(peaks.coincident_peak(loads, "place", ["state"])) == [
        ("a", "s", hour(0), 5.0, hour(0), 5.0, 5.0),
        ("b", "s", hour(0), 5.0, hour(1), 3.0, 0.0),
    ]


def test_high_load_period_ends_at_low_or_missing_hour(frame):
    load_by_hour = {0: 8.0, 1: 10.0, 2: 7.9, 3: 9.0, 5: 9.0}
    loads = frame(
        LOADS_SCHEMA,
        *[("a", hour(n), load) for n, load in load_by_hour.items()],
        ("b", hour(0), 0.0),
    )
    assert rows(peaks.find_high_load_periods(loads, ["place"], 0.8)) == [
        ("a", hour(0), hour(1), 2, 18.0, 10.0),
        ("a", hour(3), hour(3), 1, 9.0, 9.0),
        ("a", hour(5), hour(5), 1, 9.0, 9.0),
    ]


def fit_row_by_row(pdf: pd.DataFrame, iterations: int) -> pd.Series:
    """Run row-level iterative proportional fitting on `state`, `subsector`, `mwh`, `benchmark`."""
    cells = pdf.drop_duplicates(["state", "subsector"])
    scale = pdf.mwh.sum() / cells.benchmark.sum()
    fitted = pdf.mwh
    for margin in ["state", "subsector"] * iterations:
        targets = pdf[margin].map(cells.groupby(margin).benchmark.sum() * scale)
        fitted = fitted * targets / fitted.groupby(pdf[margin]).transform("sum")
    return fitted


@pytest.mark.parametrize("iterations", [2, 9])
def test_calibration_matches_row_level_fitting(frame, iterations):
    valid_rows = [
        ("s", "x", 1.0, 30.0),
        ("s", "x", 2.0, 30.0),
        ("s", "y", 4.0, 10.0),
        ("t", "x", 8.0, 20.0),
    ]
    schema = "state string, subsector string, value double"
    modelled = frame(
        schema, *[row[:3] for row in valid_rows], ("t", "y", 5.0), ("t", "x", -1.0)
    )
    benchmark = frame(
        schema, *{(s, t, target) for s, t, _, target in valid_rows}, ("t", "y", 0.0)
    )
    fitted = rows(
        calibration.calibrate(modelled, benchmark, ("state", "subsector"), iterations)
    )
    expected = fit_row_by_row(
        pd.DataFrame(valid_rows, columns=["state", "subsector", "mwh", "benchmark"]),
        iterations,
    )
    assert [row[3] for row in fitted] == pytest.approx(expected.tolist())


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, awkward_dir):
    homes = read_table(awkward_dir, "home_loads").dropna()
    groups = homes.groupby(["geography", "scenario", "metric"]).value.agg(sorted)
    result = totals.approx_load_percentiles(spark, awkward_dir).fillna(NULL).collect()
    assert len(result) == len(groups)
    for row in result:
        values = groups[row[:3]]
        assert (row.value_count, row.value_max) == (len(values), values[-1])
        for quantile, estimate in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            assert (
                estimate
                in values[min_rank - 1 : math.ceil((quantile + 0.005) * len(values))]
            )


def test_approx_distinct_counts_are_within_five_percent(spark, large_dir):
    def compute_exact_counts(pdf):
        series_key = ["sample_id", "scenario", "metric"]
        key_sets = ["sample_id"], series_key, [*series_key, "ts"]
        return (len(pdf), *(len(pdf.drop_duplicates(columns)) for columns in key_sets))

    homes = read_table(large_dir, "home_loads")
    exact = {
        ("geography", geo): compute_exact_counts(pdf)
        for geo, pdf in homes.groupby("geography")
    }
    exact["overall", NULL] = compute_exact_counts(homes)
    profile = totals.approx_dimension_profile(spark, large_dir).fillna(NULL)
    estimated = {row[:2]: row[2:] for row in rows(profile)}
    assert estimated.keys() == exact.keys()
    for key, counts in estimated.items():
        assert counts[0] == exact[key][0]
        assert counts == pytest.approx(exact[key], rel=0.05, abs=2)


def test_stratified_sample_has_exact_size_and_ignores_row_order(spark):
    unit = col("id") % 5011
    stratum = when(unit < 5000, "large").when(unit < 5010, "ten")
    population_df = spark.range(10_022).select(
        stratum.alias("stratum"), unit.alias("unit")
    )

    def sample_units(df, seed):
        return rows(
            sampling.sample_stratified_units(df, ["stratum"], "unit", 10, seed),
            "stratum",
            "unit",
        )

    sample = sample_units(population_df, 1)
    assert [name for name, _ in sample] == [None, *["large"] * 500, "ten"]
    assert np.mean([n for name, n in sample if name == "large"]) == pytest.approx(
        2500, rel=0.1
    )
    assert (
        sample_units(population_df.repartition(7), 1)
        == sample
        != sample_units(population_df, 2)
    )


def test_sample_keeps_all_rows_per_unit_and_estimates_total(spark, large_dir, tmp_path):
    strata = (
        models.sample_dataset(spark, large_dir, str(tmp_path)).fillna(NULL).collect()
    )
    homes = read_table(large_dir, "home_loads")
    units = homes.groupby(["geography", "sample_id"]).value.agg(rows="size", kwh="sum")
    assert sum(row.population for row in strata) == len(units)
    expected_row_count = 0
    for row in strata:
        sampled_units = units.loc[row.geography].loc[row.sample_ids]
        assert row.sample_ids == sorted(set(row.sample_ids))
        assert row.drawn == len(sampled_units) == math.ceil(row.population / 10)
        assert row.estimated_kwh == pytest.approx(
            sampled_units.kwh.mean() * row.population
        )
        expected_row_count += sampled_units.rows.sum()
    assert (
        spark.read.parquet(str(tmp_path / "sample.parquet")).count()
        == expected_row_count
    )
    assert sum(row.estimated_kwh for row in strata) == pytest.approx(
        units.kwh.sum(), rel=0.35
    )


def test_clusters_are_compact_and_centroid_distances_are_exact(
    spark, awkward_dir, tmp_path
):
    homes = read_table(awkward_dir, "home_loads")
    elapsed = homes.ts - homes.groupby("sample_id").ts.transform("min")
    plug_loads = homes.assign(hour=elapsed.dt.seconds // 3600)[
        homes.metric == "el_plug"
    ]
    hourly_means = plug_loads.pivot_table("value", "sample_id", "hour").dropna()
    shapes = hourly_means.div(hourly_means.sum(axis=1), axis=0).to_numpy()
    clustered = models.cluster_load_shapes(spark, awkward_dir, str(tmp_path))
    result = clustered.orderBy("sample_id").toArrow().to_pandas()
    assert result.sample_id.tolist() == hourly_means.index.tolist()
    assert result.peak_hour.tolist() == shapes.round(9).argmax(axis=1).tolist()

    centroids = np.array([shapes[result.cluster == n].mean(axis=0) for n in range(5)])
    distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        result.distance, distances[result.index, result.cluster], atol=1e-12
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    assert result.distance.sum() <= 0.4 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
    written = (
        spark.read.parquet(str(tmp_path / "mean_shapes.parquet"))
        .orderBy("cluster")
        .collect()
    )
    np.testing.assert_allclose([row.mean_shape for row in written], centroids)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_clustering_handles_fewer_profiles_than_clusters(frame, count):
    shapes = frame(
        "unit int, shape array<double>", *[(n, [1 / 24] * 24) for n in range(count)]
    )
    assignments, _ = clustering.cluster_profiles(shapes, clusters=5, seed=0)
    assert rows(assignments, "cluster", "distance") == [(0, 0.0)] * count


def test_infers_building_type_for_held_out_series(spark, awkward_dir):
    result = models.infer_building_type(spark, awkward_dir).collect()
    records = read_table(awkward_dir, "dimension_records")
    lookup = read_table(awkward_dir, "load_lookup")
    labelled = lookup[
        lookup.subsector.isin(records.id[records.dimension == "building_type"])
    ]
    unambiguous = labelled.drop_duplicates(["id", "subsector"]).drop_duplicates(
        "id", keep=False
    )
    type_by_id = dict(zip(unambiguous.id, unambiguous.subsector))
    labels = {
        n: type_by_id.get(n) for n in set(read_table(awkward_dir, "load_series").id)
    }
    assert (
        len(result) == len(labels) and {row.id: row.label for row in result} == labels
    )
    assert {row.predicted for row in result} <= {
        row.label for row in result if row.role == "train"
    }
    held_out = [row for row in result if row.role == "test"]
    assert {row.id for row in held_out} == {
        n for n in labels if labels[n] and n % 5 == 0
    }
    assert len(held_out) >= 20
    assert np.mean([row.predicted == row.label for row in held_out]) >= 0.7


@pytest.mark.parametrize("labelled, predicted", [((), None), ([(1, "shop")], "shop")])
def test_predictions_require_at_least_one_training_series(frame, labelled, predicted):
    features = frame("id long, level double", (1, 1.0), (2, 2.0))
    labels = frame("id long, label string", *labelled)
    inferred = classification.infer_labels(features, labels, lit(False), seed=0)
    assert rows(inferred, "predicted") == [(predicted,)] * 2
