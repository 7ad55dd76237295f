"""Tests that the forward test starts from the standard screen and derives equity curves from its positions."""

import datetime as dt

import numpy as np
import pandas as pd

from signalframe.operators.periods import published
from signalframe.plans.forward_test import run_forward_test
from signalframe.plans.screens import run_universe_screen
from tests.awkward_data import walk
from tests.builders import read_csv_rows, day, make_quote_feed
from tests.compare import assert_same_rows


def test_trades_strategies_selected_at_cutoff_and_averages_equity_by_portfolio(
    spark, tmp_path
):
    series = {f"S{n}": walk(150 + 10 * n, n, reversal=0.8) for n in range(5)}
    series["S1"][125:140] = [None] * 15
    series |= {
        "SEESAW": [100, 110] * 80,
        "ENDED": walk(90, 7),
        "LATE": [None] * 118 + walk(40, 8),
    }
    quotes = make_quote_feed(spark, **series)
    cutoff = day(121)
    curves = run_forward_test(quotes, str(tmp_path / "test"), cutoff, top=2)
    leaderboard = run_universe_screen(
        published(quotes, before=cutoff), str(tmp_path / "screen")
    )
    ranking_cols = ["stock", "strat", "performance", "place"]
    assert_same_rows(
        curves.select(ranking_cols).distinct(),
        leaderboard.where("stock <> 'ENDED'").select(ranking_cols),
    )
    saved_rankings = [
        [row[:2] for row in read_csv_rows(tmp_path / run / "v000001/leaderboard")]
        for run in ("test", "screen")
    ]
    assert saved_rankings[0] == saved_rankings[1]

    curves_pdf = curves.toPandas().sort_values("quote_date")
    rank_by_stock = dict(leaderboard.select("stock", "place").collect())
    for stock, group in curves_pdf.groupby("stock"):
        prices = pd.Series(
            series[stock], [day(1) + dt.timedelta(n) for n in range(len(series[stock]))]
        ).dropna()
        returns = np.log(prices).diff()[cutoff:]
        assert group.quote_date.tolist() == returns.index.tolist()
        np.testing.assert_allclose(group.market_equity, np.exp(returns.cumsum()))
        np.testing.assert_allclose(
            group.strategy_equity,
            np.exp((group.position.to_numpy() * returns).cumsum()),
        )
        assert stock != "SEESAW" or group.position.tolist() == np.sign(returns).tolist()
    summary = (tmp_path / "test" / "v000001" / "summary.txt").read_text()
    for portfolio, group in curves_pdf.groupby("portfolio"):
        constituents = [
            stock
            for stock, rank in rank_by_stock.items()
            if (rank <= 2) == (portfolio == "top")
        ]
        for portfolio_col, equity_col in {
            "portfolio_market": "market_equity",
            "portfolio_equity": "strategy_equity",
        }.items():
            pivoted = group.pivot(
                index="quote_date", columns="stock", values=equity_col
            ).reindex(columns=constituents)
            np.testing.assert_allclose(
                group[portfolio_col],
                pivoted.ffill().fillna(1).mean(axis=1)[group.quote_date],
            )
        assert (
            f"{portfolio}: {len(constituents)} stocks, market {group.portfolio_market.iloc[-1]:.6f}"
            in summary
        )
