"""Data quality checks exposed as named queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedledger.quality import batches, files, stored
from feedledger.sources.tables import read_table


def preview_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines of each feed's latest file."""
    return files.preview_latest_files(read_table(spark, data_dir, "quote_fetches"))


def infer_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field in each file."""
    return files.infer_field_types(read_table(spark, data_dir, "quote_fetches"))


def file_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines as invalid, incomplete, too long, misdated or loadable."""
    return files.count_lines_by_defect(read_table(spark, data_dir, "quote_fetches"))


def republished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a feed republished an earlier day's file."""
    return files.find_duplicate_files(read_table(spark, data_dir, "quote_fetches"))


def mirror_feed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the feeds that mirror each other's files and so are not independent sources."""
    return files.group_mirror_feeds(read_table(spark, data_dir, "quote_fetches"))


def reconcile_files_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's latest file with its stored rows to find the days that need reloading."""
    fetches = read_table(spark, data_dir, "quote_fetches")
    quotes = read_table(spark, data_dir, "stored_quotes")
    return files.compare_with_target(fetches, quotes)


def compare_loaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the batches that the strict and lenient rules would load differently."""
    return batches.find_loader_mismatches(read_table(spark, data_dir, "raw_quotes"))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's raw fields: null, invalid and distinct counts and maximum length."""
    return batches.profile_fields(read_table(spark, data_dir, "raw_quotes"))


def float_precision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision lost per currency by staging rates as 32-bit floats."""
    return batches.measure_float_precision_loss(
        read_table(spark, data_dir, "raw_quotes")
    )


def batch_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the currencies added, removed or corrected each time a day was re-extracted."""
    return batches.diff_consecutive_batches(read_table(spark, data_dir, "raw_quotes"))


def approx_frequent_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the placeholder values that most often break date and rate parsing."""
    return batches.find_frequent_bad_values(read_table(spark, data_dir, "raw_quotes"))


def short_day_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored day's row count, using the feed's recent days as the baseline."""
    return stored.check_daily_row_counts(read_table(spark, data_dir, "stored_quotes"))


def implausible_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored quotes that are non-positive, crossed or inconsistent with their parity."""
    return stored.find_implausible_quotes(read_table(spark, data_dir, "stored_quotes"))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each currency's median and tail buy-sell spread, for setting alert thresholds."""
    return stored.estimate_spread_quantiles(
        read_table(spark, data_dir, "stored_quotes")
    )


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many feeds and rate series the table covers, by month and overall."""
    return stored.estimate_monthly_coverage(
        read_table(spark, data_dir, "stored_quotes")
    )
