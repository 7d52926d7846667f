"""Anomaly scoring of staged quotes against the full history of their series, before they are promoted."""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.operators.groups import get_max_row_per_group, skew_aware_join
from feedledger.rates.closes import filter_priced_quotes
from feedledger.schemas import RATE_COLUMNS, SERIES_KEY, SERIES_DAY_KEY
from feedledger.session import materialize

LEVEL_DAYS = 5
ANOMALY_THRESHOLD = 6.0
MAX_SCORE = 1000.0

# Converts the median absolute change to a standard deviation, assuming normally distributed changes.
_MAD_SCALE_FACTOR = 1.4826


class Signal(NamedTuple):
    """A metric monitored per quote. If ``wanders``, it is a random walk whose tolerance grows with time since last seen."""

    sql: str
    wanders: bool
    least_scale: float


SIGNALS = {
    "rate": Signal("ln(tx_venda)", wanders=True, least_scale=1e-3),
    "parity": Signal("ln(par_venda)", wanders=True, least_scale=1e-3),
    "spread": Signal("ln(tx_venda) - ln(tx_compra)", wanders=False, least_scale=1e-4),
    "parity_spread": Signal(
        "ln(par_venda) - ln(par_compra)", wanders=False, least_scale=1e-4
    ),
}

_HAS_VALID_RATES = " AND ".join(
    f"coalesce({rate} > 0 AND {rate} < double('inf'), false)" for rate in RATE_COLUMNS
)


@dataclass(frozen=True)
class QuoteBaselines:
    """The baseline level and scale of each signal, per series and per currency code across all feeds.

    Both tables hold the baseline in a ``norm`` struct. Baselines are built from medians, so they are
    robust to outliers in the history.
    """

    by_series: DataFrame
    by_code: DataFrame
    level_days: int

    @classmethod
    def fit(cls, quotes: DataFrame, level_days: int = LEVEL_DAYS) -> Self:
        """Estimate scales from every stored day, and current levels from each series' last ``level_days`` days.

        Every series contributes to the baseline of its currency code. A series with fewer than ``level_days``
        days has too little history for its own baseline, so its quotes fall back to that of the code.
        """
        valid_quotes = (
            filter_priced_quotes(quotes)
            .filter(_HAS_VALID_RATES)
            .select(*SERIES_DAY_KEY, "dt_execucao_dag", *RATE_COLUMNS)
        )
        recency_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("quote_date"))
        daily_signals = (
            get_max_row_per_group(valid_quotes, SERIES_DAY_KEY, ["dt_execucao_dag"])
            .selectExpr(
                *SERIES_DAY_KEY,
                *(f"{signal.sql} AS {name}" for name, signal in SIGNALS.items()),
            )
            .withColumn("age", F.row_number().over(recency_window))
            .withColumns(
                {
                    f"{name}_before": F.lead(name).over(recency_window)
                    for name in SIGNALS
                }
            )
        )
        series_baseline_sql = _baseline_sql(
            last_day="max(quote_date)",
            level=f"median({{0}}) FILTER (WHERE age <= {level_days})",
            scale=f"{_MAD_SCALE_FACTOR} * median(abs({{0}} - {{0}}_before))",
        )
        series_baselines = materialize(
            daily_signals.groupBy(SERIES_KEY).agg(
                F.expr(series_baseline_sql), F.expr("count(*) AS days")
            )
        )

        # Variation between feeds exceeds variation within a feed, so widen the scale by their interdecile range.
        interdecile_range = "approx_percentile(norm.{0}_level, 0.9) - approx_percentile(norm.{0}_level, 0.1)"
        code_baseline_sql = _baseline_sql(
            last_day="approx_percentile(norm.last_day, 0.5)",
            level="approx_percentile(norm.{0}_level, 0.5)",
            scale=f"greatest(approx_percentile(norm.{{0}}_scale, 0.5), ({interdecile_range}) / 2, 0.002d)",
        )
        by_series = series_baselines.filter(f"days >= {level_days}").drop("days")
        return cls(
            by_series,
            series_baselines.groupBy("co_moeda").agg(F.expr(code_baseline_sql)),
            level_days,
        )

    def score(
        self, staged_quotes: DataFrame, threshold: float = ANOMALY_THRESHOLD
    ) -> DataFrame:
        """Add a score for each signal, in standard deviations, and their maximum as ``anomaly_score``.

        ``basis`` names the baseline used: the row's own ``series``, its currency code across the ``market``,
        or ``none``. ``suspect`` rows have a ``reason``: the highest-scoring signal, ``unusable`` if the
        code is null or a rate is null, non-positive or non-finite, or ``unknown_code``.
        """
        by_code = self.by_code.withColumnRenamed("norm", "shared")
        with_baselines = skew_aware_join(
            skew_aware_join(staged_quotes, self.by_series, SERIES_KEY),
            by_code,
            ["co_moeda"],
        )
        basis = "CASE WHEN norm IS NOT NULL THEN 'series' WHEN shared IS NOT NULL THEN 'market' ELSE 'none' END"
        score_cols = [f"{name}_score" for name in SIGNALS]
        score_exprs = [
            f"if(usable, {_deviation_score_sql(name, self.level_days)}, NULL) AS {name}_score"
            for name in SIGNALS
        ]
        top_signal_cases = " ".join(
            f"WHEN {name}_score >= anomaly_score THEN '{name}'" for name in SIGNALS
        )
        reason = f"""CASE WHEN NOT usable THEN 'unusable' WHEN basis = 'none' THEN 'unknown_code'
                          WHEN anomaly_score < {threshold} THEN NULL {top_signal_cases} END"""
        overall = f"""CASE WHEN NOT usable THEN {MAX_SCORE}d WHEN basis = 'none' THEN {threshold}d
                           ELSE least(greatest({", ".join(score_cols)}), {MAX_SCORE}d) END"""
        return (
            with_baselines.selectExpr(
                *staged_quotes.columns,
                f"{basis} AS basis",
                "coalesce(norm, shared) AS norm",
            )
            .selectExpr("*", f"co_moeda IS NOT NULL AND {_HAS_VALID_RATES} AS usable")
            .selectExpr("*", *score_exprs)
            .selectExpr("*", f"{overall} AS anomaly_score")
            .selectExpr(
                *staged_quotes.columns,
                "basis",
                *score_cols,
                "anomaly_score",
                f"{reason} AS reason",
            )
            .selectExpr("*", "reason IS NOT NULL AS suspect")
        )


def _baseline_sql(last_day: str, level: str, scale: str) -> str:
    """Build the aggregate expression for the ``norm`` struct, from templates where ``{0}`` is the signal name."""
    fields = (
        f"{level.format(name)} AS {name}_level, {scale.format(name)} AS {name}_scale"
        for name in SIGNALS
    )
    return f"struct({last_day} AS last_day, {', '.join(fields)}) AS norm"


def _deviation_score_sql(name: str, level_days: int) -> str:
    signal = SIGNALS[name]
    time_scaling = (
        f"sqrt(abs(datediff(run_date, norm.last_day)) + {max(level_days // 2, 1)})"
        if signal.wanders
        else "1"
    )
    return f"abs({signal.sql} - norm.{name}_level) / (greatest(norm.{name}_scale, {signal.least_scale}d) * {time_scaling})"
