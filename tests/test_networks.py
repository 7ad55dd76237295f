"""Neural network studies match or beat simple baselines and report metrics consistent with their positions."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from signalframe.operators.features import BIN_COLUMNS, ZSCORE_COLUMNS
from signalframe.operators.splits import in_sample
from signalframe.plans import networks
from signalframe.plans.features_sql import ZSCORE_BY_TRAIN, ZSCORE_LAGS
from signalframe.plans.feed_sql import COMPLETE_DATES
from signalframe.sources.tables import read_aligned_prices
from tests.brute_force import can_be_fitted, logistic_probabilities
from tests.single_series import (
    query_series_by_key,
    build_lag_features,
    with_four_level_bins,
)

KEY_COLUMNS = ["instrument", "price_date"]


def binned_days(duck):
    series = query_series_by_key(duck, COMPLETE_DATES)
    return pd.concat(
        {
            name: with_four_level_bins(build_lag_features(prices))
            for name, prices in series.items()
        },
        names=KEY_COLUMNS,
    )


def index_by_instrument_date(pdf):
    return (
        pdf.astype({"price_date": "datetime64[us]"}).set_index(KEY_COLUMNS).sort_index()
    )


def halves(pdf):
    return (pdf[pdf.is_train], pdf[~pdf.is_train]) if "is_train" in pdf else (pdf, pdf)


def max_achievable_hits(pdf, bin_columns):
    return (
        pdf.groupby([*bin_columns, "direction"]).size().groupby(bin_columns).max().sum()
    )


def cross_entropy(probability, is_up):
    return -np.log(np.where(is_up, probability, 1 - probability)).mean()


def assert_equity_curves(pdf):
    _, test = halves(pdf)
    for column, position in {
        "market_equity": 1,
        "strategy_equity": test.position,
    }.items():
        expected = np.exp((position * test.log_return).groupby("instrument").cumsum())
        np.testing.assert_allclose(pdf[column], expected.reindex(pdf.index), rtol=1e-9)


@pytest.mark.parametrize("query", [networks.mlp_in_sample, networks.mlp_holdout])
def test_pooled_mlp(spark, data_dir, duck, query):
    actual = index_by_instrument_date(query(spark, data_dir).toPandas())
    expected = binned_days(duck)
    assert actual.direction.to_dict() == expected.direction.to_dict()
    joined = actual.join(expected[["log_return", *BIN_COLUMNS]])
    train, _ = halves(joined)
    assert (joined.groupby(BIN_COLUMNS).position.nunique() == 1).all()
    assert (train.position == train.direction).sum() >= max_achievable_hits(
        train, ["bin_1"]
    )
    assert_equity_curves(joined)
    if "is_train" in joined:
        assert joined.is_train.equals(
            index_by_instrument_date(duck.sql(ZSCORE_BY_TRAIN).df()).is_train.loc[
                joined.index
            ]
        )


@pytest.mark.parametrize(
    "query, features",
    [
        (networks.up_net_in_sample, ZSCORE_LAGS),
        (networks.up_net_holdout, ZSCORE_BY_TRAIN),
    ],
    ids=["in_sample", "holdout"],
)
def test_pooled_up_network(spark, data_dir, duck, query, features):
    actual = index_by_instrument_date(query(spark, data_dir).toPandas())
    expected = index_by_instrument_date(duck.sql(features).df().dropna())
    assert actual.is_up.to_dict() == (expected.log_return > 0).to_dict()
    joined = expected.join(actual.drop(columns="is_train", errors="ignore"))
    train, _ = halves(joined)
    baseline_probs = logistic_probabilities(
        train[ZSCORE_COLUMNS].to_numpy(),
        train.is_up.to_numpy(),
        train[ZSCORE_COLUMNS].to_numpy(),
    )[:, 2]
    assert (
        cross_entropy(train.probability, train.is_up)
        <= cross_entropy(baseline_probs, train.is_up) + 0.005
    )
    assert (
        joined.position.tolist() == np.where(joined.probability > 0.5, 1, -1).tolist()
    )
    assert_equity_curves(joined)


def test_mlp_per_instrument(spark, data_dir, duck):
    actual = (
        networks.mlp_per_instrument(spark, data_dir).toPandas().set_index("instrument")
    )
    series = {
        instrument: pdf
        for instrument, pdf in binned_days(duck).groupby("instrument")
        if can_be_fitted(pdf)
    }
    assert set(actual.index) == set(series)
    for instrument, pdf in series.items():
        row = actual.loc[instrument]
        assert row.n_days == len(pdf)
        assert (row.base_hits, row.max_hits) == (
            max_achievable_hits(pdf, BIN_COLUMNS[:1]),
            max_achievable_hits(pdf, BIN_COLUMNS),
        )
        assert row.base_hits <= row.n_hits <= row.max_hits
        assert row.market == pytest.approx(np.exp(pdf.log_return.sum()))
    assert actual.n_hits.sum() >= 0.9 * actual.max_hits.sum()


def test_up_network_per_instrument(spark, data_dir, duck):
    actual = (
        networks.up_net_per_instrument(spark, data_dir)
        .toPandas()
        .set_index("instrument")
    )
    splits = {
        instrument: halves(pdf)
        for instrument, pdf in duck.sql(ZSCORE_BY_TRAIN)
        .df()
        .dropna()
        .groupby("instrument")
    }
    assert set(actual.index) == {
        instrument
        for instrument, (train, _) in splits.items()
        if (train.log_return > 0).nunique() == 2
    }
    for instrument, row in actual.iterrows():
        train, test = splits[instrument]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.base_loss == pytest.approx(
            cross_entropy((train.log_return > 0).mean(), train.log_return > 0)
        )
        assert row.market == pytest.approx(np.exp(test.log_return.sum()))
    assert actual.n_train @ actual.train_loss < actual.n_train @ actual.base_loss
    pdf = (
        duck.sql(ZSCORE_BY_TRAIN)
        .df()
        .dropna()
        .rename(columns={"instrument": "symbol", "price_date": "date"})
    )
    labelled_df = spark.createDataFrame(
        pdf.assign(date=pdf.date.dt.date, is_up=(pdf.log_return > 0).astype(int))
    )
    for instrument, test in (
        networks.UP_NETWORK.fit_each_series(labelled_df)
        .where("NOT is_train")
        .toPandas()
        .groupby("symbol")
    ):
        is_long = test.probability > 0.5
        assert actual.test_loss[instrument] == pytest.approx(
            cross_entropy(test.probability.clip(1e-7, 1 - 1e-7), test.is_up)
        )
        assert actual.accuracy[instrument] == pytest.approx(
            (is_long == test.is_up).mean()
        )
        assert actual.strategy[instrument] == pytest.approx(
            np.exp(np.where(is_long, 1, -1) @ test.log_return)
        )


def test_block_averaged_up_network_is_no_worse_than_logistic_regression(
    spark, market_dir
):
    model = replace(networks.UP_NETWORK, block_days=500)
    pdf = networks.fit_predict_up_network(
        read_aligned_prices(spark, market_dir), in_sample, model
    ).toPandas()
    baseline_probs = logistic_probabilities(
        pdf[ZSCORE_COLUMNS].to_numpy(),
        pdf.is_up.to_numpy(),
        pdf[ZSCORE_COLUMNS].to_numpy(),
    )[:, 2]
    assert len(pdf) > 3 * model.block_days
    assert (
        cross_entropy(pdf.probability, pdf.is_up)
        <= cross_entropy(baseline_probs, pdf.is_up) + 0.005
    )


def test_network_holdout_curves_match_both_holdout_studies(spark, awkward_dir):
    combined = index_by_instrument_date(
        networks.network_holdout_curves(spark, awkward_dir).toPandas()
    )
    mlp_result = index_by_instrument_date(
        networks.mlp_holdout(spark, awkward_dir).toPandas()
    )
    up_net_result = index_by_instrument_date(
        networks.up_net_holdout(spark, awkward_dir).toPandas()
    ).reindex(mlp_result.index)
    assert (
        combined.is_train.equals(mlp_result.is_train)
        and combined.up_probability.isna().any()
    )
    strategy_columns = ["position", "strategy_equity"]
    np.testing.assert_allclose(
        combined[["mlp_position", "mlp_equity", "market_equity"]],
        mlp_result[[*strategy_columns, "market_equity"]],
    )
    np.testing.assert_allclose(
        combined.filter(like="up_"), up_net_result[["probability", *strategy_columns]]
    )
