"""Track each feed's currency codes and labels over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.times import QUOTE_DATE
from feedledger.operators.components import connected_components
from feedledger.operators.groups import skew_aware_join
from feedledger.rates.closes import with_streak_ids
from feedledger.schemas import LABEL_COLUMNS, SERIES_KEY, SERIES_DAY_KEY


def detect_code_changes(quotes: DataFrame) -> DataFrame:
    """Return the codes that ``joined`` or ``left`` a feed since its previous day with stored rows.

    A code joins on a date if its previous date differs from the feed's, and leaves after a date if its
    next date differs. Both windows run over distinct dates, which bounds their partition size.
    """
    dated = quotes.filter("dt_referencia IS NOT NULL").selectExpr(
        *SERIES_KEY, f"{QUOTE_DATE} AS quote_date"
    )

    def get_adjacent_dates(
        keys: list[str], prev_column: str, next_column: str
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("quote_date")
        distinct_dates = dated.groupBy(*keys).agg(
            F.expr("explode(collect_set(quote_date)) AS quote_date")
        )
        adjacent_dates = {
            prev_column: F.lag("quote_date").over(window),
            next_column: F.lead("quote_date").over(window),
        }
        return distinct_dates.withColumns(adjacent_dates)

    feed_days = get_adjacent_dates(["feed_id"], "feed_before", "feed_after")
    changes = """stack(2, quote_date, feed_before, 'joined', NOT own_before <=> feed_before,
                          feed_after, quote_date, 'left', NOT own_after <=> feed_after)"""
    return (
        skew_aware_join(
            get_adjacent_dates(SERIES_KEY, "own_before", "own_after"),
            feed_days,
            ["feed_id", "quote_date"],
            "inner",
        )
        .selectExpr(
            *SERIES_KEY,
            f"{changes} AS (quote_date, previous_date, change_kind, happens)",
        )
        .filter("happens")
        .select("feed_id", "quote_date", "co_moeda", "previous_date", "change_kind")
    )


def build_label_history(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of type and symbol per feed and code, each version valid until the next starts."""
    # Sort by load time descending, nulls last.
    latest_first = (
        "dt_execucao_dag IS NULL, TIMESTAMP_NTZ '1970-01-01 00:00:00' - dt_execucao_dag"
    )
    daily_labels = (
        quotes.dropna(subset=["dt_referencia", *LABEL_COLUMNS])
        .groupBy(*SERIES_KEY, F.expr(f"{QUOTE_DATE} AS quote_date"))
        .agg(F.expr(f"min(struct({latest_first}, no_moeda, tp_moeda)) AS chosen"))
        .select(*SERIES_DAY_KEY, "chosen.tp_moeda", "chosen.no_moeda")
    )
    return (
        with_streak_ids(daily_labels, "struct(tp_moeda, no_moeda)", "stretch")
        .groupBy(*SERIES_KEY, F.expr("int(stretch) AS version_no"), *LABEL_COLUMNS)
        .agg(F.expr("min(quote_date) AS valid_from"))
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy(*SERIES_KEY).orderBy("version_no")
            ),
        )
    )


def build_currency_lineage(quotes: DataFrame) -> DataFrame:
    """Group each feed's codes that are linked, directly or transitively, by having ever shared a symbol."""
    symbols = quotes.selectExpr(*SERIES_KEY, "nullif(no_moeda, '') AS symbol")
    components = connected_components(
        symbols, "co_moeda", ["symbol"], scope=["feed_id"]
    )
    return components.selectExpr(
        *SERIES_KEY, "root AS root_code", "group_size AS code_count"
    )
