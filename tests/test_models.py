"""Tests for model accuracy on held-out data and for target leakage."""

import random
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import add_months, col, when

from orderbook import Tables
from orderbook.crosscheck import build_sql
from orderbook.plans.analytics.timing import monthly_schedule
from orderbook.plans.models.anomalies import billing_anomalies
from orderbook.plans.models.domains import activity_domain_suggestion
from orderbook.plans.models.forecast import schedule_forecast
from orderbook.plans.models.risks import order_abandon_risk, unpaid_invoice_risk
from orderbook.plans.models.segments import customer_segments
from tests import builders as b
from tests.compare import assert_matches_sql, rows
from tests.running import configured


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "facts", "learned", "valid"),
    [
        (unpaid_invoice_risk, "scored_invoices", "risk", "risk between 0 and 1"),
        (order_abandon_risk, "scored_orders", "risk", "risk between 0 and 1"),
        (
            activity_domain_suggestion,
            "recorded_domains",
            "suggested_domain",
            "suggested_domain is not null",
        ),
        (customer_segments, "customer_profiles", "segment", "segment between 0 and 5"),
        (
            schedule_forecast,
            "budget_year_actuals",
            "forecast",
            "forecast between 0 and 1e18",
        ),
    ],
)
def test_models_score_expected_rows_on_messy_data(
    spark, messy, job, facts, learned, valid
):
    result_df = job(spark, messy)
    assert (
        assert_matches_sql(result_df.drop(learned), build_sql(facts), messy)
        == result_df.where(valid).count()
        > 0
    )


@pytest.mark.parametrize(
    ("job", "outcome", "least_area", "calibration"),
    [
        (unpaid_invoice_risk, "short_paid", 0.66, 0.05),
        (order_abandon_risk, "abandoned", 0.63, 0.02),
    ],
)
def test_risk_models_meet_holdout_auc_and_calibration_targets(
    spark, data_dir, job, outcome, least_area, calibration
):
    scored_pdf = job(spark, f"{data_dir}/sf0.1").toPandas()
    assert area_under_curve(scored_pdf[outcome], scored_pdf.risk) >= least_area
    assert abs(scored_pdf.risk.mean() - scored_pdf[outcome].mean()) <= calibration


@pytest.mark.parametrize(
    ("job", "column", "value"),
    [
        (unpaid_invoice_risk, "paid_amount", 0),
        (order_abandon_risk, "status_id", b.ABANDONED),
    ],
)
def test_scored_year_labels_do_not_leak_into_risk_scores(
    spark, data_dir, job, column, value
):
    tables = Tables.from_folder(spark, f"{data_dir}/sf0.001")
    before = rows(job(spark, tables))
    altered_col = when(col("doc_id").isin([row[0] for row in before]), value).otherwise(
        col(column)
    )
    after = rows(
        job(
            spark,
            tables.replace(
                billing_docs=tables.billing_docs.withColumn(column, altered_col)
            ),
        )
    )
    assert after == [(key, True, risk) for key, _, risk in before]


def test_risk_defaults_to_one_half_without_training_data(spark, extracts):
    source = extracts(
        billing_docs=[b.order(1)], custom_fields=[b.field(1, b.START, "1/1/2024")]
    )
    assert rows(order_abandon_risk(spark, source)) == [(1, False, 0.5)]


def test_suggestions_meet_holdout_accuracy_target(spark, data_dir):
    labelled_pdf = (
        activity_domain_suggestion(spark, f"{data_dir}/sf0.01").dropna().toPandas()
    )
    assert (
        labelled_pdf.recorded_domain == labelled_pdf.suggested_domain
    ).mean() >= 0.72


@pytest.fixture
def suggest(spark, extracts):
    """Return a function that suggests a domain for each order, given as a (subject, domain ID) pair."""

    def suggest_domains(orders):
        source = extracts(
            billing_docs=[
                b.order(n, subject=subject) for n, (subject, _) in enumerate(orders)
            ],
            custom_fields=[
                b.field(n, b.DOMAIN, domain) for n, (_, domain) in enumerate(orders)
            ],
            code_lists=[
                b.entry("constant", n, text1=name)
                for n, name in enumerate(["Food", "Metal", "Rare"], 1)
            ],
        )
        return [row[2] for row in rows(activity_domain_suggestion(spark, source))]

    return suggest_domains


def test_suggestions_ignore_own_label_case_accents_and_whitespace(suggest):
    train_orders = [("pâtisserie du matin", "1")] * 4 + [("soudage du soir", "2")] * 3
    subject_variants = [
        "PATISSERIE",
        unicodedata.normalize("NFD", "  Pâtisserie\n"),
        "pâtisserie",
    ]
    eval_orders = [
        *zip(subject_variants, ["2", "3", None], strict=True),
        ("Soudage", "1"),
        (None, None),
        ("", None),
    ]
    assert suggest(train_orders + eval_orders)[len(train_orders) :] == [
        "Food",
        "Food",
        "Food",
        "Metal",
        "Food",
        "Food",
    ]


def test_sole_labelled_order_gets_no_suggestion(suggest):
    assert suggest([("soudage", "2"), ("cuisine", None)]) == [None, "Metal"]


def test_segments_explain_most_of_the_variance(spark, data_dir):
    customers_pdf = customer_segments(spark, f"{data_dir}/sf0.01").toPandas()
    log_features = np.log1p(
        customers_pdf[["n_orders", "ordered"]].astype(float).clip(lower=0)
    )
    features = log_features.assign(funded_share=customers_pdf.funded_share)
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(customers_pdf.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.4 * (scaled**2).to_numpy().sum()
    assert (
        customers_pdf.groupby(["n_orders", "ordered", "funded_share"])
        .segment.nunique()
        .max()
        == 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_segments_do_not_depend_on_partitioning(spark, messy):
    expected = rows(customer_segments(spark, messy))
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert rows(customer_segments(spark, messy)) == expected


@pytest.mark.parametrize("n_customers", [1, 4])
def test_identical_customers_share_one_segment(spark, extracts, n_customers):
    source = extracts(
        billing_docs=[b.order(n, customer_id=n) for n in range(n_customers)]
    )
    assert rows(customer_segments(spark, source), "segment") == [(0,)] * n_customers


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    baseline_df = monthly_schedule(spark, source, year=2023).withColumn(
        "month_start", add_months("month_start", 12)
    )
    joined_df = schedule_forecast(spark, source).join(
        baseline_df, ["structure_id", "month_start"], "left"
    )
    error, naive_error = joined_df.selectExpr(
        "sum(abs(actual - forecast))", "sum(abs(actual - nvl(scheduled, 0)))"
    ).first()
    assert error < naive_error


def test_budget_year_actuals_do_not_leak_into_forecast(spark, messy):
    tables = Tables.from_folder(spark, messy)
    history_tables = tables.replace(
        instalments=tables.instalments.where("year(due_ts) < 2024")
    )
    with_actuals, without_actuals = (
        rows(schedule_forecast(spark, source).drop("actual"))
        for source in (tables, history_tables)
    )
    assert with_actuals == without_actuals


def test_detects_injected_anomalies_with_expected_reasons(spark, extracts):
    rng = random.Random(0)
    docs, lines, instalments, fields = [], [], [], []
    for n in range(200):
        # One product costs 100 times as much as the other; this must not be flagged as an anomaly.
        price = rng.randint(900, 1100) * (100 if n % 2 else 1) * (30 if n == 0 else 1)
        docs += [
            b.order(n, product_id=n % 2, total_amount=price),
            b.invoice(1000 + n, paid_amount=price * (n != 1)),
        ]
        lines += [b.line(n, n, price), b.line(1000 + n, 1000 + n, price)]
        instalments.append(b.instalment(n, 1000 + n, price))
        fields.append(b.field(n, b.CONTRACT, str(price // 5 if n == 2 else price)))
    instalments.append(b.instalment(3, None, 2 * docs[6]["total_amount"]))
    lines.append(b.line(5000, None, -docs[8]["total_amount"], source=1004))
    source = extracts(
        billing_docs=docs,
        billing_lines=lines,
        instalments=b.assign_instalment_ids(instalments),
        custom_fields=fields,
    )

    anomalies = rows(
        billing_anomalies(spark, source), "anomaly_rank", "score", "order_id", "reason"
    )
    assert {row[2]: row[3] for row in anomalies} == {
        0: "price",
        1: "payments",
        2: "contract",
        3: "schedule",
        4: "credits",
    }
    assert [row[0] for row in anomalies] == [1, 2, 3, 4, 5]
    assert [row[1] for row in anomalies] == sorted(
        (row[1] for row in anomalies), reverse=True
    )


@pytest.mark.parametrize("n_orders", [19, 20, 200])
def test_detects_single_contract_outlier_regardless_of_group_size(
    spark, extracts, n_orders
):
    docs = [b.order(n, product_id=1, total_amount=1000) for n in range(n_orders)]
    source = extracts(billing_docs=docs, custom_fields=[b.field(0, b.CONTRACT, "1")])
    anomalies_df = billing_anomalies(spark, source).where("reason = 'contract'")
    assert rows(anomalies_df, "order_id", "anomaly_rank", "score") == [(0, 1, 3996)]


@pytest.mark.usefixtures("as_if_large")
def test_suggestions_scale_to_many_domains(spark, extracts):
    order_ids = range(3 * 1500)
    source = extracts(
        billing_docs=[
            b.order(n, subject=f"cours de matière{n // 3}") for n in order_ids
        ],
        custom_fields=[b.field(n, b.DOMAIN, str(n // 3)) for n in order_ids if n % 3],
        code_lists=[b.entry("constant", n, text1=f"domain {n}") for n in range(1500)],
    )
    suggestions = rows(
        activity_domain_suggestion(spark, source), "order_id", "suggested_domain"
    )
    assert suggestions == [(n, f"domain {n // 3}") for n in order_ids]
