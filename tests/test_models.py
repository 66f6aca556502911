"""Tests for model holdout performance, persistence, and handling of edge-case and empty input."""

import numpy as np
import pytest
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from leadmill.plans.cases.sql_spec import CASE_DURATIONS_SQL
from leadmill.plans.leads.overview import COUNT_COLUMNS
from leadmill.plans.leads.sql_spec import LEAD_OVERVIEW_SQL
from leadmill.plans.models import (
    case_durations,
    note_types,
    open_scores,
    sale_scores,
    segments,
)
from leadmill.plans.models import sql_spec as model_sql
from leadmill.sources.outputs import Outputs
from tests.support.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.support.dumps import make_call
from tests.support.odd_rows import make_edge_case_tables


@pytest.fixture(scope="module", autouse=True)
def after_an_observed_job(spark):
    """Models must work in a session where an export has already counted rows via Observation."""
    spark.range(1).observe(Observation(), F.count("*")).collect()


def area_under_roc(holdout_pdf, label_col):
    positives = holdout_pdf[label_col].sum()
    rank_sum = holdout_pdf.score.rank()[holdout_pdf[label_col] == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(holdout_pdf) - positives)
    )


def test_sale_scores_meet_auc_threshold_and_match_saved_model(spark, sample_dumps, out):
    scores_df = sale_scores.lead_sale_scores(spark, sample_dumps, out)
    auc = area_under_roc(scores_df.where("NOT is_train").toPandas(), "was_sold")
    assert auc >= 0.67
    report = Outputs(spark, out).last_report(sale_scores.NAME)
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.001)
    rescored_df = sale_scores.score_new_leads(spark, sample_dumps, out)
    assert_same_rows(rows_of(rescored_df), rows_of(scores_df, "dealid", "score"))


def test_open_scores_meet_auc_threshold_and_match_saved_model(spark, sample_dumps, out):
    holdout_df = open_scores.email_open_scores(spark, sample_dumps, out).where(
        "NOT is_train"
    )
    assert area_under_roc(holdout_df.toPandas(), "was_read") >= 0.6
    rescored_df = open_scores.score_new_sends(spark, sample_dumps, out).join(
        holdout_df, "send_id", "semi"
    )
    assert_same_rows(rows_of(rescored_df), rows_of(holdout_df, "send_id", "score"))


def test_forecasts_outperform_training_median_baseline(spark, sample_dumps, out):
    forecasts_df = case_durations.case_duration_forecast(spark, sample_dumps, out)
    pdf = forecasts_df.toPandas().dropna()
    holdout_pdf = pdf[~pdf.is_train]
    train_median = pdf[pdf.is_train].actual_days.median()
    mae = (holdout_pdf.actual_days - holdout_pdf.predicted_days).abs().mean()
    assert mae <= 0.85 * (holdout_pdf.actual_days - train_median).abs().mean()
    rescored_df = case_durations.forecast_new_cases(spark, sample_dumps, out)
    assert set(rows_of(forecasts_df, *rescored_df.columns)) <= set(rows_of(rescored_df))


def test_note_classifier_meets_accuracy_threshold(spark, sample_dumps, out):
    predictions_df = note_types.contact_type_from_notes(spark, sample_dumps, out)
    holdout_pdf = predictions_df.where("NOT is_train").toPandas().dropna()
    assert (holdout_pdf.contact_type == holdout_pdf.predicted_type).mean() >= 0.75
    rescored_df = note_types.classify_new_notes(spark, sample_dumps, out)
    assert rows_of(rescored_df) == rows_of(predictions_df, *rescored_df.columns)


@pytest.mark.parametrize("tables", ["odd_dumps", "sample_dumps"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (sale_scores.lead_sale_scores, model_sql.LABELLED_LEADS_SQL),
        (open_scores.email_open_scores, model_sql.LABELLED_SENDS_SQL),
        (note_types.contact_type_from_notes, model_sql.LABELLED_NOTES_SQL),
    ],
    ids=["sales", "opens", "notes"],
)
def test_classifier_split_and_labels_match_sql(spark, request, tables, job, sql):
    input_dir = request.getfixturevalue(tables)
    assert assert_matches_sql(
        job(spark, input_dir).drop("score", "predicted_type"), input_dir, sql
    )


def test_models_converge_with_default_tolerance(spark, sample_dumps, monkeypatch):
    original_fit, fit_stats = JavaEstimator._fit, []

    def fit_and_record_stats(estimator, train_df):
        summary = (model := original_fit(estimator, train_df)).summary
        n_iter = (
            summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
        )
        fit_stats.append((n_iter, estimator.getMaxIter(), estimator.isSet("tol")))
        return model

    monkeypatch.setattr(JavaEstimator, "_fit", fit_and_record_stats)
    sale_scores.lead_sale_scores(spark, sample_dumps)
    open_scores.email_open_scores(spark, sample_dumps)
    case_durations.case_duration_forecast(spark, sample_dumps)
    segments.lead_behaviour_segments(spark, sample_dumps)
    assert len(fit_stats) == 4 and all(
        n_iter < max_iter and not tol_set for n_iter, max_iter, tol_set in fit_stats
    )


def test_holdout_labels_do_not_leak_into_scores(spark, odd_dumps, dumps):
    tables = make_edge_case_tables(seed=1)
    for lead in tables["deals"]:
        if (lead["datecr"] or "").startswith("2019"):
            lead["salesdate"] = "20190130"
    for send in tables["email_sends"]:
        if (
            send["date_sent"]
            and send["date_sent"].year == 2019
            and send["is_read"] == "0"
        ):
            send["is_read"] = "1"
    relabelled_dumps = dumps(**tables)
    key_by_job = {
        sale_scores.lead_sale_scores: "dealid",
        open_scores.email_open_scores: "send_id",
    }
    for job, key in key_by_job.items():
        before, after = (
            dict(rows_of(job(spark, path), key, "score"))
            for path in (odd_dumps, relabelled_dumps)
        )
        assert all(0 <= score <= 1 for score in before.values())
        assert after == pytest.approx(before, abs=1e-9)


def test_forecasts_are_finite_and_non_negative_on_edge_cases(spark, odd_dumps):
    forecasts_df = case_durations.case_duration_forecast(spark, odd_dumps)
    assert_matches_sql(
        forecasts_df.drop("predicted_days"), odd_dumps, CASE_DURATIONS_SQL
    )
    assert all(
        0 <= days < np.inf for (days,) in rows_of(forecasts_df, "predicted_days")
    )


def test_models_fall_back_to_defaults_without_training_data(spark, dumps):
    input_dir = dumps(
        deals=[{"dealid": 1}],
        activity=[{**make_call(1, 1, None), "description": "?"}],
        property_cases=[{"propertyid": 1, "startdate": "20180101"}],
    )
    assert sale_scores.lead_sale_scores(spark, input_dir).first().score == 0.5
    assert (
        note_types.contact_type_from_notes(spark, input_dir).first().predicted_type
        == "Admin"
    )
    assert (
        case_durations.case_duration_forecast(spark, input_dir).first().predicted_days
        == 0
    )
    assert open_scores.email_open_scores(spark, input_dir).isEmpty()


def test_segments_meet_explained_variance_threshold(spark, sample_dumps, out):
    segments_df = segments.lead_behaviour_segments(spark, sample_dumps, out)
    counts_sql = f"SELECT dealid, {', '.join(COUNT_COLUMNS)} FROM ({LEAD_OVERVIEW_SQL})"
    assert_matches_sql(segments_df.drop("segment"), sample_dumps, counts_sql)

    leads_pdf = segments_df.toPandas()
    features = np.log1p(leads_pdf[list(COUNT_COLUMNS)])
    by_segment = features.groupby(leads_pdf.segment)
    within_cluster_sse = (
        ((features - by_segment.transform("mean")) ** 2).to_numpy().sum()
    )
    assert (
        within_cluster_sse
        <= 0.55 * ((features - features.mean()) ** 2).to_numpy().sum()
    )

    summary = np.array(rows_of(Outputs(spark, out).read("lead_behaviour_segments")))
    assert summary[:, :2].tolist() == [
        [n, size] for n, size in enumerate(by_segment.size())
    ]
    assert summary.shape == (6, 8) and np.allclose(summary[:, 2:], by_segment.mean())


@pytest.mark.parametrize("distinct_profiles", [0, 1, 3, 6, 7])
def test_all_segments_are_used_given_enough_distinct_profiles(spark, distinct_profiles):
    # One high-weight profile, far from a cluster of nearly identical low-weight profiles.
    profiles = [
        (0, 0, 0, 0, 0, 0, 10**6),
        *((10**6 + n, 0, 0, 0, 0, 0, 1) for n in range(1, 7)),
    ]
    rows = profiles[:distinct_profiles]
    schema = ", ".join(f"{name} bigint" for name in (*COUNT_COLUMNS, "leads"))
    assigned_df = segments.assign_segments(spark.createDataFrame(rows, schema), 6)
    segment_ids = {segment for (segment,) in rows_of(assigned_df, "segment")}
    assert len(segment_ids) == min(distinct_profiles, 6) and segment_ids <= set(
        range(6)
    )
