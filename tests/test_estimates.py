"""Test sketches against exact counts, Markov solvers against iteration, and uplift on a known effect."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from leadmill.operators import absorbing_chain
from leadmill.plans.attribution import markov
from leadmill.plans.attribution.sql_spec import JOURNEY_TOUCHES_SQL
from leadmill.plans.attribution.uplift import campaign_uplift, count_open_leads_by_day
from leadmill.plans.cases.process import expected_days_to_close
from leadmill.plans.cases.sql_spec import STAGE_VISITS_SQL
from leadmill.plans.graph.campaigns import (
    approx_campaign_overlap,
    approx_campaign_reach,
)
from leadmill.plans.graph.sql_spec import EXACT_OVERLAP_SQL, EXACT_REACH_SQL
from leadmill.plans.leads.conversion import approx_days_to_sale
from leadmill.plans.leads.identity import approx_placeholder_contacts
from leadmill.plans.leads.sql_spec import CONTACT_VALUE_COUNTS_SQL, LEAD_MART_SQL
from tests.support.compare import assert_same_rows, rows_of, query_rows
from tests.support.dumps import make_call, write_dumps


def make_mailing(entry_id, send_date="20190107"):
    name = f"List {entry_id}"
    entry = {"entry_id": entry_id, "channel": "mail", "send_date": send_date}
    return {**entry, "campaign_name": name, "filename": name}


@pytest.fixture(params=["odd_dumps", "sample_dumps"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def long_lists(tmp_path_factory):
    """Write dumps with audiences several times larger than the sketch size."""
    audiences = [
        range(90_000),
        range(90_000),
        range(45_000, 135_000),
        range(0, 135_000, 3),
        range(9),
    ]
    return write_dumps(
        tmp_path_factory.mktemp("lists"),
        deals=[{"dealid": dealid} for dealid in range(135_000)],
        campaigns=[make_mailing(entry_id) for entry_id in range(len(audiences))],
        list_recipients=[
            {"filename": f"List {entry_id}", "dealid": dealid}
            for entry_id, dealids in enumerate(audiences)
            for dealid in dealids
        ],
    )


@pytest.mark.parametrize(
    "folder", ["odd_dumps", "sample_dumps", "long_lists"], indirect=True
)
def test_approx_reach_and_overlap_are_within_tolerance(spark, folder):
    reach = rows_of(approx_campaign_reach(spark, folder))
    for estimate, exact in zip(reach, query_rows(folder, EXACT_REACH_SQL), strict=True):
        assert estimate == (*exact[:-1], pytest.approx(exact[-1], rel=0.05, abs=2))
    overlap = rows_of(approx_campaign_overlap(spark, folder))
    for estimate, exact in zip(
        overlap, query_rows(folder, EXACT_OVERLAP_SQL), strict=True
    ):
        assert estimate == (*exact[:-1], pytest.approx(exact[-1], abs=0.02))
        assert 0 <= estimate[-1] <= 1


def test_approx_percentiles_are_within_rank_error(spark, folder):
    sql = f"SELECT brand, source, list(days) FROM ({LEAD_MART_SQL}) WHERE days >= 0 GROUP BY ALL"
    estimates = rows_of(approx_days_to_sale(spark, folder))
    for estimate, (*group_key, days) in zip(
        estimates, query_rows(folder, sql), strict=True
    ):
        assert estimate[:3] == (*group_key, len(days))
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            assert value in days
            assert np.mean(np.array(days) < value) - 0.01 <= quantile
            assert np.mean(np.array(days) <= value) + 0.01 >= quantile


def test_placeholder_contacts_include_frequent_and_exclude_rare_values(spark, folder):
    threshold = max(0.002 * query_rows(folder, "SELECT count(*) FROM deals")[0][0], 3)
    exact = query_rows(folder, CONTACT_VALUE_COUNTS_SQL)
    actual = set(rows_of(approx_placeholder_contacts(spark, folder)))
    assert {row for row in exact if row[2] >= threshold} <= actual
    assert actual <= {row for row in exact if row[2] >= threshold / 2}


def test_removal_effects_match_brute_force(spark, folder):
    sql = f"SELECT dealid, sold, sent_at, campaign_id FROM ({JOURNEY_TOUCHES_SQL})"
    paths = [
        ["start", *(touch[3] for touch in touches), "sale" if sold else "lost"]
        for (_, sold), touches in itertools.groupby(
            query_rows(folder, sql), key=lambda row: row[:2]
        )
    ]
    journey_counts = Counter(campaign for path in paths for campaign in set(path[1:-1]))
    state_index = {
        state: n
        for n, state in enumerate(["start", "sale", "lost", *sorted(journey_counts)])
    }
    transition_counts = np.zeros((len(state_index), len(state_index)))
    for path in paths:
        for origin, target in itertools.pairwise([*path, path[-1]]):
            transition_counts[state_index[origin], state_index[target]] += 1

    def compute_sale_probability(removed_state):
        transition_matrix = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        transition_matrix[state_index[removed_state]] = 0
        return np.linalg.matrix_power(transition_matrix, 2**14)[
            state_index["start"], state_index["sale"]
        ]

    baseline = compute_sale_probability("lost")
    effects = {
        campaign: 1 - compute_sale_probability(campaign) / baseline
        for campaign in sorted(journey_counts)
    }
    total = sum(effects.values())
    expected = [
        (c, journey_counts[c], effect, effect / total) for c, effect in effects.items()
    ]
    assert_same_rows(rows_of(markov.markov_attribution(spark, folder)), expected)


@pytest.mark.parametrize(("salesdate", "effect"), [("20190107", 1.0), (None, 0.0)])
def test_campaign_without_sales_gets_exactly_zero_credit(
    spark, dumps, salesdate, effect
):
    folder = dumps(
        deals=[{"dealid": 1, "salesdate": salesdate}, {"dealid": 2}],
        campaigns=[make_mailing(1), make_mailing(2)],
        list_recipients=[{"filename": f"List {n}", "dealid": n} for n in (1, 2)],
    )
    effects = rows_of(markov.markov_attribution(spark, folder))
    assert effects == [(1, 1, effect, effect), (2, 1, 0.0, 0.0)]


def test_removal_effects_scale_to_thousands_of_campaigns(spark):
    # One buyer's path covers all 5,200 campaigns, the other's only the last 1,200. Both loop back
    # 300 campaigns once, and the first also cycles between two campaigns a million times.
    last_id = 5199
    transitions = {
        (n - 1, n): 1 + (n > 4000) + 2 * (4400 < n <= 4700)
        for n in range(1, last_id + 1)
    }
    transitions |= {(None, 0): 1, (None, 4000): 1, (4700, 4400): 2, (256, 255): 10**6}
    transitions[255, 256] += 10**6
    rows = [
        (origin, n, True, count, 0, n) for (origin, n), count in transitions.items()
    ]
    schema = "origin long, campaign_id long, sold boolean, steps long, journeys long, first_at int"
    effects_df = markov.compute_removal_effects(spark.createDataFrame(rows, schema))
    expected = [(n, 0.5 if n < 4000 else 1.0) for n in range(last_id + 1)]
    assert_same_rows(rows_of(effects_df, "campaign_id", "removal_effect"), expected)


def test_tiled_solver_matches_dense_matrix_inverse(spark, monkeypatch):
    monkeypatch.setattr(absorbing_chain, "MAX_TILE_SIDE", 5)
    rng = np.random.default_rng(0)
    probs = rng.random((24, 24)) * (rng.random((24, 24)) < 0.15)
    probs /= probs.sum(axis=1, keepdims=True) + 0.1
    transitions = [(*edge, float(prob)) for edge, prob in np.ndenumerate(probs) if prob]
    transitions_df = spark.createDataFrame(
        transitions, "source long, target long, chance double"
    )
    fundamental_matrix = np.linalg.inv(np.eye(23) - probs[1:, 1:])
    visits_from_start = probs[0, 1:] @ fundamental_matrix
    success_probs = fundamental_matrix @ probs[1:, 0]
    overall_prob = probs[0, 0] + probs[0, 1:] @ success_probs
    expected = [
        overall_prob,
        *visits_from_start / fundamental_matrix.diagonal() * success_probs,
    ]
    actual = rows_of(absorbing_chain.compute_success_probabilities(transitions_df, 23))
    assert [prob for _, prob in actual] == pytest.approx(expected)


def test_expected_days_to_close_match_value_iteration(spark, folder):
    transitions, open_cases = defaultdict(list), []
    for _, history in itertools.groupby(
        query_rows(folder, STAGE_VISITS_SQL), key=lambda row: row[0]
    ):
        visits = list(history)
        stages = [visit[2] for visit in visits]
        if "Closed" not in stages:
            open_cases.append(visits[-1])
            continue
        for prev_visit, next_visit in itertools.pairwise(
            visits[: stages.index("Closed") + 1]
        ):
            transitions[prev_visit[2]].append(
                ((next_visit[3] - prev_visit[3]).days, next_visit[2])
            )
    days_to_close = {}
    for _ in range(300):
        days_to_close = {
            stage: sum(
                duration + days_to_close.get(target, 0) for duration, target in outgoing
            )
            / len(outgoing)
            for stage, outgoing in transitions.items()
        }
    expected = [
        (case, stage, entered_on, days_to_close.get(stage))
        for case, _, stage, entered_on in open_cases
    ]
    assert_same_rows(rows_of(expected_days_to_close(spark, folder)), expected)


def test_uplift_recovers_known_effect_despite_selection_bias(spark, dumps):
    # Both lists oversample booked leads, whose baseline conversion is higher; only the first has an effect.
    rng = random.Random(5)
    deals, activity, recipients = [], [], []
    for dealid in range(20_000):
        is_booked = rng.random() < 0.3
        on_list = [rng.random() < (0.7 if is_booked else 0.1) for _ in range(2)]
        is_converted = rng.random() < (0.30 if is_booked else 0.02) + 0.10 * on_list[0]
        created_on = date(2019, 1, 1) - timedelta(days=rng.randrange(200))
        sold_on = "20190120" if is_converted else None
        deals.append(
            {"dealid": dealid, "datecr": f"{created_on:%Y%m%d}", "salesdate": sold_on}
        )
        activity += [make_call(dealid, dealid, "APSET-Booked", "20190102")] * is_booked
        recipients += [
            {"filename": f"List {n}", "dealid": dealid} for n in (0, 1) if on_list[n]
        ]
    folder = dumps(
        deals=deals,
        activity=activity,
        campaigns=[make_mailing(0), make_mailing(1)],
        list_recipients=recipients,
    )
    effective, ineffective = (
        campaign_uplift(spark, folder).orderBy("campaign_id").collect()
    )
    assert effective.uplift == pytest.approx(0.10, abs=0.02)
    assert (
        effective.extra_sales_low
        < 0.10 * effective.recipients
        < effective.extra_sales_high
    )
    assert ineffective.extra_sales_low < 0 < ineffective.extra_sales_high


def test_open_leads_change_strata_on_expected_days(spark):
    start = date(2019, 1, 1)
    days = [start + timedelta(days=n) for n in range(-2, 15)]
    columns = (
        "datecr",
        "reached_on",
        "booked_on",
        "lost_on",
        "emailed_on",
        "salesdate",
    )
    dates = [
        n if n is None else start + timedelta(days=n) for n in (0, 2, 2, None, -5, 12)
    ]
    schema = "brand string, source string, " + ", ".join(
        f"{name} date" for name in columns
    )
    counts_df = count_open_leads_by_day(
        spark.createDataFrame([("a", None, *dates)] * 2, schema), days, 3
    )
    assert rows_of(
        counts_df, "day", "traits.age_band", "traits.progress", *counts_df.columns[2:]
    ) == [
        (
            start + timedelta(days=n),
            int(n > 7),
            "booked" if n > 2 else None,
            2,
            2 * (n >= 9),
        )
        for n in range(12)
    ]


def test_uplift_invariants_hold_on_edge_case_data(spark, odd_dumps):
    effects = campaign_uplift(spark, odd_dumps).collect()
    assert {row.channel for row in effects} == {"sms", "mail"}
    for row in effects:
        assert max(row.sales, round(row.expected_sales, 9)) <= row.matched_recipients
        assert row.matched_recipients <= row.recipients
        assert row.extra_sales_low <= row.extra_sales <= row.extra_sales_high


@pytest.mark.parametrize(
    "job",
    [
        markov.markov_attribution,
        expected_days_to_close,
        campaign_uplift,
        approx_campaign_overlap,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_dumps_produce_no_estimates(spark, empty_dumps, job):
    assert job(spark, empty_dumps).collect() == []
