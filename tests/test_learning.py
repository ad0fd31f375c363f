import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardmart.equivalent_sql import VIEWS_SQL_PATH
from cardmart.learning.classifier import area_under_curve
from cardmart.learning.clusters import segment_customers, customer_behaviour_clusters
from cardmart.learning.fraud_score import (
    FraudModel,
    fit_fraud_model,
    build_fraud_features,
    fraud_score_unlabelled,
)
from cardmart.learning.lapse_score import customer_lapse_score
from cardmart.learning.linked_cards import fraud_linked_cards
from cardmart.learning.relativities import (
    ATTRIBUTES,
    FITTED_FRAUD_SQL,
    fit_relativities,
    fraud_risk_relativities,
)
from cardmart.model.star import StarSchema
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_latest_report,
    run_duckdb_sql,
    write_extract,
)


def run_reference_query(data_dir, query):
    return run_duckdb_sql(data_dir, VIEWS_SQL_PATH.read_text() + query)[1]


def pairwise_auc(scores, labels):
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    positives = scores[labels][:, None]
    negatives = scores[~labels][None, :]
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def test_area_under_curve(spark):
    rows = [(0.1, False), (0.4, False), (0.4, True), (0.8, True), (0.2, True)]
    scored_df = make_dataframe(spark, "score double, label boolean", *rows)
    assert area_under_curve(scored_df, "score", "label") == pytest.approx(
        pairwise_auc(*zip(*rows))
    )
    assert area_under_curve(scored_df.where("label"), "score", "label") is None


def test_fraud_score_beats_channel_baseline_on_holdout(spark, medium_dir, tmp_path):
    scores = {
        row.transaction_id: row
        for row in fraud_score_unlabelled(spark, medium_dir, str(tmp_path)).collect()
    }
    facts = run_reference_query(
        medium_dir,
        "SELECT transaction_id, is_fraud, channel, date_key >= '2017-01-01' FROM facts",
    )
    assert len(scores) == len(facts)
    train_labels = defaultdict(list)
    for txn_id, is_fraud, channel, in_holdout_period in facts:
        split = (
            "unlabelled"
            if is_fraud is None
            else "holdout" if in_holdout_period else "train"
        )
        assert scores[txn_id][1:3] == (is_fraud, split)
        assert 0 <= scores[txn_id].fraud_score <= 1
        train_labels[channel] += [is_fraud] * (split == "train")

    holdout = [
        (scores[txn_id], channel)
        for txn_id, _, channel, _ in facts
        if scores[txn_id].data_split == "holdout"
    ]
    labels = [row.is_fraud for row, _ in holdout]
    model_auc = pairwise_auc([row.fraud_score for row, _ in holdout], labels)
    baseline_auc = pairwise_auc(
        [np.mean(train_labels[channel] or [0]) for _, channel in holdout], labels
    )
    report = read_latest_report(tmp_path, "fraud_score")
    assert model_auc > baseline_auc
    assert (report["holdout_auc"], report["channel_auc"]) == pytest.approx(
        (model_auc, baseline_auc), abs=1e-12
    )
    regression = FraudModel.load(spark, report["model"]).regression
    assert regression.coefficients["amount_doublings"] > 0
    assert regression.iterations == report["iterations"] > 0


def test_fraud_score_handles_high_cardinality_channel(spark, tmp_path):
    rng, rows = random.Random(1), []
    for channel in range(72):
        # Only rare channels can have a high fraud rate. Within each channel, larger amounts are riskier.
        num_txns, fraud_rate = (
            (300, 0.01) if channel < 40 else (100, rng.choice([0.01, 0.3]))
        )
        for _ in range(num_txns):
            amount = rng.choice([5, 500])
            timestamp = datetime(rng.choice([2015, 2018]), 1, 1)
            label = (
                "Yes"
                if rng.random() < fraud_rate * (1.5 if amount == 500 else 0.5)
                else "No"
            )
            rows.append(
                {
                    "date": timestamp,
                    "use_chip": f"channel {channel}",
                    "amount": f"${amount}",
                    "label": label,
                }
            )
    rows = [
        {"id": n, "transaction_id": n, "entry_no": n, **row}
        for n, row in enumerate(rows)
    ]
    fraud_score_unlabelled(
        spark,
        write_extract(tmp_path, raw_transactions=rows, fraud_labels=rows),
        str(tmp_path),
    )
    report = read_latest_report(tmp_path, "fraud_score")
    assert report["holdout_auc"] >= report["channel_auc"] > 0.75


def test_holdout_labels_do_not_leak_into_fraud_model(spark, awkward_dir):
    features_df = build_fraud_features(StarSchema(spark, awkward_dir))
    flipped_df = features_df.withColumn(
        "is_fraud", F.expr("if(data_split = 'holdout', NOT is_fraud, is_fraud)")
    )
    scores_df, flipped_scores_df = (
        fit_fraud_model(df).score(df)["transaction_id", "fraud_score"]
        for df in (features_df, flipped_df)
    )
    assert dict(scores_df.collect()) == pytest.approx(
        dict(flipped_scores_df.collect()), abs=1e-5
    )


def test_lapse_score_is_comparable_to_recency_baseline_without_leakage(
    spark, medium_dir, tmp_path
):
    actual = customer_lapse_score(spark, medium_dir, str(tmp_path)).collect()
    expected = run_reference_query(
        medium_dir,
        """SELECT client_id, count(*) FILTER (date_key <= '2018-10-31') AS txns,
                  DATE '2018-10-31' - max(date_key) FILTER (date_key <= '2018-10-31'), max(date_key) <= '2018-10-31'
           FROM facts WHERE client_id NOTNULL AND date_key BETWEEN '2017-11-01' AND '2019-10-31'
           GROUP BY client_id HAVING txns > 0""",
    )
    assert_same_rows([row[:4] for row in actual], expected)
    labels = [row.lapsed for row in actual]
    model_auc = pairwise_auc([row.lapse_score for row in actual], labels)
    assert (
        model_auc >= pairwise_auc([row.recency_days for row in actual], labels) - 0.03
    )
    assert read_latest_report(tmp_path, "lapse_score")["auc"] == pytest.approx(
        model_auc, abs=1e-12
    )
    assert read_latest_report(tmp_path, "lapse_score")["iterations"] > 0

    rows = pq.read_table(f"{medium_dir}/raw_transactions.parquet").to_pylist()
    historical_rows = [
        row for row in rows if row["date"] and row["date"].date() <= date(2018, 10, 31)
    ]
    historical_dir = write_extract(tmp_path / "past", raw_transactions=historical_rows)
    historical_scores = {
        row.client_id: row.lapse_score
        for row in customer_lapse_score(spark, historical_dir).collect()
    }
    assert historical_scores == pytest.approx(
        {row.client_id: row.lapse_score for row in actual}, abs=1e-4
    )


def assert_valid_segments(customers):
    customers = sorted(customers, key=lambda row: row.total_value)
    log_features = np.log1p(
        np.maximum(np.array([row[1:4] for row in customers], dtype=float), 0)
    )
    points = (log_features - log_features.mean(axis=0)) / np.where(
        np.ptp(log_features, axis=0) > 0, log_features.std(axis=0), np.inf
    )
    segments = np.array([row.segment for row in customers]) - 1
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert assigned_distances.sum() <= sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(points, 5)
    )
    assert list(centroids[:, 1]) == sorted(centroids[:, 1], reverse=True)


def test_behaviour_clusters_converge_and_are_tighter_than_value_quintiles(
    spark, medium_dir, tmp_path
):
    customers = customer_behaviour_clusters(spark, medium_dir, str(tmp_path)).collect()
    query = """SELECT client_id, txn_count, total_value, recency_days FROM customer_values
                  WHERE client_id + total_value + recency_days NOTNULL"""
    assert_same_rows(
        [row[:4] for row in customers], run_reference_query(medium_dir, query)
    )
    assert_valid_segments(customers)
    centroids = pq.read_table(tmp_path / "segment_centres" / "v000001").to_pylist()
    assert {row["segment"]: row["customers"] for row in centroids} == Counter(
        row.segment for row in customers
    )


def test_no_segment_is_empty_when_most_customers_are_identical(spark):
    day = date(2019, 10, 1)
    identical_rows = [(n, day, Decimal(5)) for n in range(900)]
    varied_rows = [
        (900 + n, day - timedelta(days=n % 2 * 400), Decimal(10 + n % 4 * 300))
        for n in range(100)
    ]
    facts_df = make_dataframe(
        spark,
        "client_id bigint, date_key date, amount decimal(12,2)",
        *identical_rows,
        *varied_rows,
    )
    customers_df, _ = segment_customers(facts_df)
    assert_valid_segments(customers_df.collect())


def assert_marginals_match(cells):
    for attribute in ATTRIBUTES:
        observed, fitted = Counter(), Counter()
        for cell in cells:
            observed[cell[attribute]] += cell.fraud_txns
            fitted[cell[attribute]] += cell.fitted_fraud
        assert all(
            abs(fitted[level] - observed[level]) <= (0.01 if observed[level] else 0)
            for level in observed
        )


def test_relativities_reproduce_marginal_fraud_counts(spark, awkward_dir, tmp_path):
    cells = fraud_risk_relativities(spark, awkward_dir, str(tmp_path)).collect()
    query = f"SELECT {', '.join(ATTRIBUTES)}, count(*), count(fraud) FROM wide WHERE is_fraud NOTNULL GROUP BY ALL"
    assert_same_rows(
        [row[:6] for row in cells], run_reference_query(awkward_dir, query)
    )
    assert_marginals_match(cells)
    factor_rows = pq.read_table(tmp_path / "member_factors" / "v000001").to_pylist()
    factors = {(row["attribute"], row["member"]): row["factor"] for row in factor_rows}
    for cell in cells:
        assert cell.fitted_rate == pytest.approx(
            np.prod([factors[name, cell[name]] for name in ATTRIBUTES])
        )


def test_relativities_converge_quickly_on_sparse_cells(spark, small_dir, tmp_path):
    assert_marginals_match(
        fraud_risk_relativities(spark, small_dir, str(tmp_path)).collect()
    )
    assert read_latest_report(tmp_path, "relativities")["iterations"] < 30

    # The ("a", None) cell can only be fitted in the limit, as factors tend to zero and infinity.
    schema = f"{', '.join(f'{name} string' for name in ATTRIBUTES)}, labelled_txns bigint, fraud_txns bigint"
    rows = [
        (c, g, None, "x", 100, n)
        for c, g, n in (("a", "p", 50), ("a", None, 0), ("b", None, 50), ("c", "p", 0))
    ]
    fit = fit_relativities(make_dataframe(spark, schema, *rows))
    assert_marginals_match(
        fit.cells.selectExpr("*", f"{FITTED_FRAUD_SQL} AS fitted_fraud").collect()
    )
    assert fit.iterations < 30


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_linked_cards_match_reference_graph_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = "SELECT card_id, merchant_id, amount FROM facts WHERE is_fraud AND card_id + merchant_id NOTNULL"
    fraud_txns = run_reference_query(data_dir, query)

    def sum_exposure(cards):
        amounts = [
            amount
            for card, _, amount in fraud_txns
            if card in cards and amount is not None
        ]
        return sum(amounts) if amounts else None

    expected = []
    for start in {card for card, _, _ in fraud_txns}:
        cards, previous_size = {start}, 0
        while len(cards) > previous_size:
            previous_size, merchants = len(cards), {
                merchant for card, merchant, _ in fraud_txns if card in cards
            }
            cards = {card for card, merchant, _ in fraud_txns if merchant in merchants}
        expected.append(
            (
                start,
                min(cards),
                len(cards),
                len(merchants),
                sum_exposure({start}),
                sum_exposure(cards),
            )
        )
    assert_same_rows(fraud_linked_cards(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(
    "job",
    [
        fraud_score_unlabelled,
        customer_lapse_score,
        customer_behaviour_clusters,
        fraud_risk_relativities,
        fraud_linked_cards,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
