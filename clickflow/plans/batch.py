"""Batch jobs over the exported topic tables.

Each function reads the tables it needs from ``tables_dir`` and returns a
lazy DataFrame; nothing runs until the caller acts on it (except where a job
must write intermediate data, which is noted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import (captcha, catalogue, decode, logins, logs, products, sequences, shopping,
                         windows)
from ..session import run_folder
from ..sources.sinks import write_topic
from ..sources.topics import (CONSUMER_COMMITS, LOG_RECORDS, LOGIN_FAILURE_BATCHES,
                              PRODUCT_RECORDS, read_table)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_RECORDS)


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRODUCT_RECORDS)


def _written(spark: SparkSession, records: DataFrame, name: str) -> DataFrame:
    """Records written to a new topic folder and read back."""
    folder = run_folder(spark, name)
    write_topic(records, folder)
    return spark.read.parquet(folder)


# Decoding and extraction

def decode_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes events and rejects to a new folder and returns the events."""
    folder = run_folder(spark, "decoded-log")
    decode.write_decoded(_log(spark, tables_dir), folder)
    return decode.read_decoded(spark, folder)[0]


def rejected_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.rejected_log_records(_log(spark, tables_dir))


def strict_decode_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raises UndecodableRecordsError when any record cannot be decoded."""
    return decode.strict_decode_log_records(_log(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.reject_summary(_log(spark, tables_dir))


def view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.view_events(_log(spark, tables_dir))


def verification_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.verification_events(_log(spark, tables_dir))


def browser_keyed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the events of both log topics, keyed by browser, to a new topic folder and returns them."""
    keyed = decode.browser_keyed_log(_log(spark, tables_dir), "logs,logs-eu", partitions=64)
    return _written(spark, keyed, "logs-by-browser")


def field_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error-level records: payload field ``level`` equal to ``ERROR``."""
    return decode.field_filter(_log(spark, tables_dir), "level", decode.level_is_error)


# Log scans

def log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_audit(_log(spark, tables_dir))


def log_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_replay(_log(spark, tables_dir), start_offset=2)


def log_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_positions(_log(spark, tables_dir))


def resume_from_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    commits = read_table(spark, tables_dir, CONSUMER_COMMITS)
    return logs.resume_from_commits(_log(spark, tables_dir), commits, group_id="log-audit")


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    commits = read_table(spark, tables_dir, CONSUMER_COMMITS)
    return logs.consumer_lag(_log(spark, tables_dir), commits)


def late_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.late_log_records(_log(spark, tables_dir))


def login_batch_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.login_batch_events(read_table(spark, tables_dir, LOGIN_FAILURE_BATCHES))


def login_failure_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses of failed logins in the log and the exported batches, each with its worst five minutes."""
    return logins.login_failure_sources(decode.failed_logins(_log(spark, tables_dir)),
                                        login_batch_events(spark, tables_dir))


# Catalogue

def catalogue_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.catalogue_latest(_products(spark, tables_dir))


def catalogue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.catalogue_history(_products(spark, tables_dir))


def publish_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the keyed catalogue records to a new topic folder and returns them."""
    records = catalogue.publish_catalogue(catalogue.catalogue_latest(_products(spark, tables_dir)))
    return _written(spark, records, "products-topic")


def catalogue_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the catalogue hour by hour into a table under the checkpoint folder."""
    return catalogue.catalogue_upsert(spark, _products(spark, tables_dir),
                                      run_folder(spark, "product-table"))


# Product counts

def product_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_view_counts(decode.view_events(_log(spark, tables_dir)))


def keyed_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive views by one browser, as a fold over each product's views."""
    return products.product_view_runs(decode.view_events(_log(spark, tables_dir)))


def product_view_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_view_count_changelog(decode.view_events(_log(spark, tables_dir)))


def named_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = products.product_view_counts(decode.view_events(_log(spark, tables_dir)))
    return products.named_product_counts(
        counts, catalogue.catalogue_latest(_products(spark, tables_dir)))


def named_product_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.named_product_count_updates(
        decode.view_events(_log(spark, tables_dir)), catalogue.catalogue_records(_products(spark, tables_dir)))


def product_count_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir)
    return products.product_count_snapshots(log, decode.view_events(log), interval_seconds=5)


def counter_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the snapshots to a new counter topic folder and returns its records."""
    records = products.counter_topic_records(product_count_snapshots(spark, tables_dir))
    return _written(spark, records, "counter-topic")


def counts_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads the written counter topic back as counts."""
    return products.counts_from_counter_topic(counter_topic_records(spark, tables_dir))


def browser_product_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.browser_product_sequence(decode.view_events(_log(spark, tables_dir)))


# Across products

def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shopping.product_funnel(decode.shopping_events(_log(spark, tables_dir)),
                                   catalogue.catalogue_latest(_products(spark, tables_dir)))


def also_viewed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shopping.also_viewed_products(decode.browser_events(_log(spark, tables_dir)),
                                         catalogue.catalogue_latest(_products(spark, tables_dir)))


# Windows

def browser_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.browser_activity(decode.view_events(_log(spark, tables_dir)))


def browser_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.browser_sessions(decode.view_events(_log(spark, tables_dir)))


def browser_activity_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.browser_activity_updates(decode.view_events(_log(spark, tables_dir)))


def deduped_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.deduped_views(decode.view_events(_log(spark, tables_dir)))


def unique_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.unique_product_views(deduped_views(spark, tables_dir))


def named_unique_product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.named_unique_product_views(
        unique_product_views(spark, tables_dir),
        catalogue.catalogue_latest(_products(spark, tables_dir)))


def deduped_product_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.deduped_product_view_counts(deduped_views(spark, tables_dir))


# Captcha

def verified_browsers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captcha.verified_browsers(decode.verification_events(_log(spark, tables_dir)))


def captcha_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captcha.captcha_status(decode.browser_events(_log(spark, tables_dir)))


def captcha_status_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captcha.captcha_status_changelog(decode.browser_events(_log(spark, tables_dir)))


def captcha_lookup_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captcha.captcha_lookup_changelog(decode.browser_events(_log(spark, tables_dir)))


def captcha_threshold_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captcha.captcha_threshold_feed(decode.browser_events(_log(spark, tables_dir)))


def captcha_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captcha.captcha_alerts(decode.browser_events(_log(spark, tables_dir)))


def captcha_alerts_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captcha.captcha_alerts_latest(decode.browser_events(_log(spark, tables_dir)))


def captcha_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the verifications to a new captcha topic folder and returns its records."""
    records = captcha.captcha_topic_records(decode.verification_events(_log(spark, tables_dir)))
    return _written(spark, records, "captcha-topic")


def captcha_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captcha.captcha_lookup_table(captcha_topic_records(spark, tables_dir))


def captcha_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captcha.captcha_outcomes(decode.browser_events(_log(spark, tables_dir)))
