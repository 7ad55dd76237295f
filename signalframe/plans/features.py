"""Feature tables and return statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.functions.trading import up_label
from signalframe.operators.features import (
    BIN_COLUMNS,
    LAG_COLUMNS,
    ZSCORE_COLUMNS,
    daily_returns,
    with_lags,
    lagged_returns,
    moment_features,
    sign_features,
    with_zscores,
)
from signalframe.operators.profiles import histogram, moments
from signalframe.operators.series import with_instrument_names, with_quote_names
from signalframe.operators.splits import (
    with_sequence_numbers,
    sequential_split,
    shuffled_split,
)
from signalframe.operators.windows import date_ordered_window
from signalframe.sources.tables import (
    read_aligned_prices,
    read_closes,
    read_instrument_prices,
)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log returns per symbol, with the previous date, direction and up-day label."""
    prices = read_closes(spark, data_dir).withColumn(
        "previous_date", F.lag("date").over(date_ordered_window())
    )
    columns = ["symbol", "date", "previous_date", "price", "log_return", "direction"]
    return with_quote_names(
        daily_returns(prices).select(*columns, up_label().alias("is_up"))
    )


def return_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five lags of each return, with a binary indicator per lag for non-negative values."""
    features = sign_features(read_closes(spark, data_dir))
    return with_quote_names(
        features.select("symbol", "date", "log_return", *LAG_COLUMNS, *BIN_COLUMNS)
    )


def price_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five lags of each price. Lags do not skip gaps, so a missing price also drops the next five rows."""
    return with_instrument_names(
        with_lags(read_instrument_prices(spark, data_dir, drop_missing=False), "price")
    )


def return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, bin edges and annualized volatility of the five-lag models' input returns."""
    return moments(lagged_returns(read_closes(spark, data_dir)))


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each symbol's daily returns with 35 equal-width bins."""
    return histogram(daily_returns(read_closes(spark, data_dir)))


def moment_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build classifier features: five lags discretized into four bins by each symbol's mean and standard deviation."""
    features = moment_features(read_closes(spark, data_dir))
    return with_quote_names(
        features.select("symbol", "date", "log_return", "direction", *BIN_COLUMNS)
    )


def zscore_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the up-day neural network: five lags, each standardized per instrument."""
    features = with_zscores(lagged_returns(read_aligned_prices(spark, data_dir)))
    return with_instrument_names(
        features.select("symbol", "date", "log_return", *ZSCORE_COLUMNS)
    )


def zscore_by_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize five lags across a random train/test split using training set statistics only."""
    features = with_zscores(
        shuffled_split(lagged_returns(read_aligned_prices(spark, data_dir))),
        fit_on="is_train",
    )
    return with_instrument_names(
        features.select("symbol", "date", "is_train", "log_return", *ZSCORE_COLUMNS)
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an exact, reproducible 50/50 random split of each symbol's feature rows, numbered by date within each set."""
    return _format_split(shuffled_split(lagged_returns(read_closes(spark, data_dir))))


def sequential_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's feature rows chronologically into train and test halves, numbered within each half."""
    return _format_split(sequential_split(lagged_returns(read_closes(spark, data_dir))))


def _format_split(features: DataFrame) -> DataFrame:
    return with_quote_names(
        with_sequence_numbers(features).select("symbol", "date", "is_train", "seq_no")
    )
