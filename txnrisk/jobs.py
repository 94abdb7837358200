"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the landed tables ``txn_raw``, ``merchants`` and
``accounts`` as Parquet.  Jobs that store layers write them under the
session's shared folder (``spark.checkpoint.dir``), in a fresh folder per
run, and return the stored result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import cleaning, features, reports, rules
from txnrisk.plans import layers
from txnrisk.sources import tables


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_txn_raw(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(_raw(spark, data_dir))


def _stored_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows stored once, for jobs that read them several times."""
    return layers.clean_rows(_raw(spark, data_dir))


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.silver_rows(_raw(spark, data_dir), tables.read_merchants(spark, data_dir))


def _with_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.merchant_rows(_raw(spark, data_dir), tables.read_merchants(spark, data_dir))


def _to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.scoring_rows(_raw(spark, data_dir), tables.read_merchants(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.score_transactions(_to_score(spark, data_dir))


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.gold_rows(_to_score(spark, data_dir))


# ---------------------------------------------------------------- cleaning


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest arrival of every transaction id, raw text unchanged."""
    return cleaning.dedup_transactions(_raw(spark, data_dir))


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its text columns given real types."""
    return cleaning.normalize_types(_raw(spark, data_dir))


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows with a valid amount and both ids present (no dedup)."""
    return cleaning.valid_transactions(cleaning.normalize_types(_raw(spark, data_dir)))


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time, date, year, month, hour and weekday of every raw row."""
    return cleaning.calendar_columns(_raw(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend and night flags of every typed row."""
    df = cleaning.time_features(cleaning.normalize_types(_raw(spark, data_dir)))
    return df.select(
        "transaction_id",
        "received_at",
        "transaction_timestamp",
        "transaction_date",
        "hour",
        "day_of_week",
        "is_weekend",
        "is_night",
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, typed, validated rows with calendar and time features."""
    return _clean(spark, data_dir)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cleaning removes, each with its reason, from the stored quarantine."""
    from txnrisk.plans import stored
    from txnrisk.sources import storage

    raw = _raw(spark, data_dir)
    clean, rejected = cleaning.sort_out(raw)
    path = storage.new_run_dir(spark, "quarantine")
    return stored.store_quarantine(rejected, raw.count(), clean.count(), path)


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, rows kept, rows removed."""
    raw = _raw(spark, data_dir)
    return cleaning.cleaning_reconciliation(raw, cleaning.clean_transactions(raw))


# ---------------------------------------------------------------- features


def account_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history mean, sample deviation and row count per account."""
    return features.account_amount_stats(_clean(spark, data_dir))


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-transaction z-score of amount within its account."""
    return features.amount_zscore(_stored_clean(spark, data_dir))


def rolling_account_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day statistics of each account's amounts."""
    return features.rolling_account_stats(_stored_clean(spark, data_dir))


def merchant_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with merchant name, country and risk level attached."""
    enriched = features.merchant_enrich(_stored_clean(spark, data_dir), tables.read_merchants(spark, data_dir))
    return enriched.select(
        "transaction_id",
        "merchant_id",
        "merchant_category",
        "merchant_name",
        "merchant_country",
        "merchant_risk_level",
    )


# ---------------------------------------------------------------- rules


def rule_high_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount above 5,000."""
    rule = rules.high_amount_rule()
    return _clean(spark, data_dir).select("transaction_id", "amount", rule.flag().alias(rule.name))


def rule_high_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account z-score beyond 3 in either direction."""
    rule = rules.high_zscore_rule()
    z = features.amount_zscore(_stored_clean(spark, data_dir))
    return z.select("transaction_id", "amount_zscore", rule.flag().alias(rule.name))


def rule_high_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of an account-day with more than 20 rows."""
    rule = rules.high_frequency_rule()
    counted = rules.with_daily_counts(_stored_clean(spark, data_dir))
    return counted.select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "daily_txn_count",
        rule.flag().alias(rule.name),
    )


def rule_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions between 22:00:00 and 05:59:59."""
    rule = rules.night_rule()
    return _clean(spark, data_dir).select("transaction_id", "hour", rule.flag().alias(rule.name))


def rule_risky_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants whose risk level is exactly 'high'."""
    rule = rules.risky_merchant_rule()
    enriched = features.merchant_enrich(_stored_clean(spark, data_dir), tables.read_merchants(spark, data_dir))
    return enriched.select(
        "transaction_id", "merchant_id", "merchant_risk_level", rule.flag().alias(rule.name)
    )


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rule flags and the weighted fraud score of every Silver row."""
    return _scored(spark, data_dir).select(
        "transaction_id",
        "account_id",
        "merchant_id",
        "transaction_date",
        "amount",
        "amount_zscore",
        "is_night",
        "merchant_risk_level",
        "is_fraud",
        "flag_high_amount",
        "flag_high_zscore",
        "flag_high_frequency",
        "flag_night_txn",
        "flag_high_risk_merchant",
        "fraud_score",
    )


def busy_account_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-days with more than 20 transactions."""
    return rules.busy_account_days(_clean(spark, data_dir))


def rule_foreign_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions outside the account's home country."""
    return rules.rule_foreign_country(_stored_clean(spark, data_dir), tables.read_accounts(spark, data_dir))


def rule_travel_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases in two countries less than an hour apart."""
    return rules.rule_travel_velocity(_stored_clean(spark, data_dir))


# ---------------------------------------------------------------- Gold and reports


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: fraud figures per merchant category and month."""
    return _gold(spark, data_dir)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overview_kpis(_gold(spark, data_dir))


def category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_volume(_gold(spark, data_dir))


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_fraud_trend(_gold(spark, data_dir))


def fraud_rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_rate_pivot(_gold(spark, data_dir))


def category_fraud_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_fraud_amount(_gold(spark, data_dir))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_categories(_gold(spark, data_dir))


def category_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_filter(_gold(spark, data_dir))


def gold_detail_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gold_detail_ranked(_gold(spark, data_dir))


def top_risk_category_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_risk_category_months(_gold(spark, data_dir))


def top_fraud_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_fraud_accounts(_with_merchants(spark, data_dir))


def hourly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_fraud(_with_merchants(spark, data_dir))


def channel_weekend_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_weekend_fraud(_with_merchants(spark, data_dir))


def risk_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_band_distribution(_scored(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_distribution(_raw(spark, data_dir))


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.partition_counts(layers.bronze_rows(_raw(spark, data_dir)))


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zscore_outliers(_to_score(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.value_histogram(_with_merchants(spark, data_dir))


# ---------------------------------------------------------------- quality


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the ten required ingestion columns the raw table has."""
    from txnrisk.operators import quality

    return quality.required_columns(tables.read_landed(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per raw column, in one pass."""
    from txnrisk.operators import quality

    return quality.null_counts(_raw(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and schema of the raw table."""
    from txnrisk.operators import quality

    return quality.table_profile(_raw(spark, data_dir))


# ---------------------------------------------------------------- profiles


def account_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account master data beside each account's clean activity."""
    from txnrisk.operators import profiles

    return profiles.account_detail(_clean(spark, data_dir), tables.read_accounts(spark, data_dir))


def merchant_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: volume, fraud rate, amount, customers, registration."""
    from txnrisk.operators import profiles

    return profiles.merchant_risk_profile(
        _clean(spark, data_dir), tables.read_merchants(spark, data_dir)
    )


def account_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day: rows, total and largest amount, merchants."""
    from txnrisk.operators import profiles

    return profiles.account_daily_activity(_clean(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows landing more than a day after their event time."""
    from txnrisk.operators import profiles

    return profiles.late_arrivals(_raw(spark, data_dir))


# ---------------------------------------------------------------- monitoring


def merchant_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and day: rows, amount, labelled frauds and accounts."""
    from txnrisk.operators import monitoring

    return monitoring.merchant_daily_activity(_clean(spark, data_dir))


def common_compromise_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each merchant's customers who were defrauded after buying there."""
    from txnrisk.operators import monitoring

    return monitoring.common_compromise_merchants(_stored_clean(spark, data_dir))


def fraud_review_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-days with a suspicious transaction, for analysts to review."""
    from txnrisk.operators import monitoring

    return monitoring.fraud_review_cases(_scored(spark, data_dir), tables.read_accounts(spark, data_dir))


def rolling_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions far above their account's seven-day average."""
    from txnrisk.operators import monitoring

    return monitoring.rolling_window_alerts(rules.score_transactions(_silver(spark, data_dir)))


def merchant_master_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant ids registered several times or not at all, and their effect on Silver."""
    from txnrisk.operators import monitoring

    return monitoring.merchant_master_audit(_clean(spark, data_dir), tables.read_merchants(spark, data_dir))


def features_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction beside what was known of its account when it arrived."""
    from txnrisk.operators import arrival

    return arrival.features_at_arrival(_stored_clean(spark, data_dir))


# ---------------------------------------------------------------- sketches


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts per category and month."""
    from txnrisk.operators import sketches

    return sketches.approx_distinct_accounts(_clean(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of amount per category."""
    from txnrisk.operators import sketches

    return sketches.approx_amount_quantiles(_clean(spark, data_dir))


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants with at least 1% of clean transactions."""
    from txnrisk.operators import sketches

    return sketches.approx_top_merchants(_stored_clean(spark, data_dir))


# ---------------------------------------------------------------- evaluation


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each rule and of the score above 0.5."""
    from txnrisk.operators import evaluation

    return evaluation.rule_precision_recall(_scored(spark, data_dir))


def rule_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and caught frauds for every combination of rule thresholds."""
    from txnrisk.operators import evaluation

    return evaluation.rule_threshold_backtest(_to_score(spark, data_dir))


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every score value used as threshold."""
    from txnrisk.operators import evaluation

    return evaluation.score_threshold_curve(_scored(spark, data_dir))


def gold_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold totals checked against Silver totals."""
    from txnrisk.operators import evaluation

    silver = _to_score(spark, data_dir)
    return evaluation.gold_silver_reconciliation(silver, layers.gold_rows(silver))


def account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the settlement account ACC_00000001."""
    return reports.account_lookup(_with_merchants(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 1,000 raw rows in transaction-id order."""
    return reports.preview_rows(_raw(spark, data_dir))


# ---------------------------------------------------------------- files and layers


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table read with its declared schema."""
    return tables.parquet_scan(spark, tables.table_path(data_dir, tables.TXN_RAW))


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions and merchants written as Parquet; transactions read back."""
    from txnrisk.sources import files, storage

    out = storage.new_run_dir(spark, "parquet_sink")
    files.parquet_sink(_raw(spark, data_dir), f"{out}/txn_raw")
    files.parquet_sink(tables.read_merchants(spark, data_dir), f"{out}/merchants")
    return tables.parquet_scan(spark, f"{out}/txn_raw")


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions written as CSV and read back as text."""
    from txnrisk.sources import files, storage

    out = storage.new_run_dir(spark, "csv_sink")
    files.csv_sink(_raw(spark, data_dir), out)
    return files.read_raw_csv(spark, out)


def bronze_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze stored partitioned by year and month, read back."""
    from txnrisk.sources import layers as stored, storage

    out = storage.new_run_dir(spark, "bronze")
    stored.bronze_write(layers.bronze_rows(_raw(spark, data_dir)), out)
    return stored.bronze_scan(spark, out)


def _store_silver(spark: SparkSession, data_dir: str, out: str) -> None:
    from txnrisk.sources import layers as stored, storage

    with storage.release_intermediates(spark):
        clean = _stored_clean(spark, data_dir)
        silver = layers.featured_rows(clean, tables.read_merchants(spark, data_dir))
        stored.silver_write(silver, out, clean.count())


def _stored_silver(spark: SparkSession, data_dir: str, job: str) -> str:
    from txnrisk.sources import storage

    out = storage.new_run_dir(spark, job)
    _store_silver(spark, data_dir, out)
    return out


def silver_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver stored partitioned by year, month and label, read back."""
    from txnrisk.sources import layers as stored

    return stored.layer_scan(spark, _stored_silver(spark, data_dir, "silver"))


def layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Silver read back with its declared schema."""
    from txnrisk.sources import layers as stored

    return stored.layer_scan(spark, _stored_silver(spark, data_dir, "silver"))


def layer_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold written twice to one layer folder; only the last write remains."""
    from txnrisk.sources import layers as stored, storage

    out = storage.new_run_dir(spark, "gold_layer")
    gold = storage.cut_lineage(_gold(spark, data_dir), "gold_rows")
    stored.layer_overwrite(gold.where(gold["year"].isNull()), out)
    stored.layer_overwrite(gold, out)
    return stored.gold_scan(spark, out)


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and Gold exposed as SQL views, with their row counts."""
    from txnrisk.sources import layers as stored, storage

    silver = storage.cut_lineage(_silver(spark, data_dir), "silver_rows")
    return stored.register_views(silver, layers.gold_rows(silver))


def silver_bucket_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver stored as a table in 64 account buckets, read back."""
    import uuid

    from txnrisk.sources import layers as stored, storage

    out = storage.new_run_dir(spark, "silver_bucketed")
    name = f"silver_by_account_{uuid.uuid4().hex[:8]}"
    with storage.release_intermediates(spark):
        clean = _stored_clean(spark, data_dir)
        silver = layers.featured_rows(clean, tables.read_merchants(spark, data_dir))
        return stored.bucket_by_account(spark, silver, name, out, rows=clean.count())


def cluster_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Silver's next version, with each account's rows together."""
    from txnrisk.sources import layers as stored, storage

    table = storage.new_run_dir(spark, "silver_versions")
    _store_silver(spark, data_dir, f"{table}/version=0")
    return stored.cluster_by_account(spark, table)


# ---------------------------------------------------------------- stored stages


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows landed as partitioned Bronze after the ingestion checks."""
    from txnrisk.plans import stored
    from txnrisk.sources import storage

    bronze, _ = stored.bronze_ingest(spark, tables.read_landed(spark, data_dir), storage.new_run_dir(spark, "bronze"))
    return bronze


def bronze_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of each day's arrivals, stored beside Bronze."""
    from txnrisk.plans import stored
    from txnrisk.sources import storage

    root = storage.new_run_dir(spark, "layers")
    stored.bronze_ingest(spark, tables.read_landed(spark, data_dir), f"{root}/bronze")
    return stored.store_arrival_report(spark, f"{root}/bronze")


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built from stored Bronze, stored with its quarantine, read back."""
    from txnrisk.plans import stored
    from txnrisk.sources import storage

    root = storage.new_run_dir(spark, "layers")
    stored.bronze_ingest(spark, tables.read_landed(spark, data_dir), f"{root}/bronze")
    return stored.silver_build(
        spark,
        f"{root}/bronze",
        tables.read_merchants(spark, data_dir),
        f"{root}/silver",
        quarantine_path=f"{root}/quarantine",
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold scored from stored Silver and published as a new version."""
    from txnrisk.plans import stored
    from txnrisk.sources import storage

    root = storage.new_run_dir(spark, "layers")
    stored.bronze_ingest(spark, tables.read_landed(spark, data_dir), f"{root}/bronze")
    stored.silver_build(spark, f"{root}/bronze", tables.read_merchants(spark, data_dir), f"{root}/silver")
    _, gold = stored.gold_build(spark, f"{root}/silver", f"{root}/gold")
    return gold


def fraud_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole Bronze, Silver, Gold run; restartable from its stage markers."""
    from txnrisk.plans import stored
    from txnrisk.sources import storage

    return stored.fraud_batch_run(
        spark,
        _raw(spark, data_dir),
        tables.read_merchants(spark, data_dir),
        storage.new_run_dir(spark, "batch"),
    )


def analysis_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud reports from stored Silver and Gold; Silver is then reorganised by account."""
    from txnrisk.plans import analysis, stored
    from txnrisk.sources import storage

    root = storage.new_run_dir(spark, "layers")
    stored.bronze_ingest(spark, tables.read_landed(spark, data_dir), f"{root}/bronze")
    silver = f"{root}/silver/version=0"
    stored.silver_build(spark, f"{root}/bronze", tables.read_merchants(spark, data_dir), silver)
    stored.gold_build(spark, silver, f"{root}/gold")
    return analysis.analysis_report_run(spark, f"{root}/silver", f"{root}/gold", f"{root}/reports")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dashboard figures computed from stored Gold, stored, and read back."""
    from txnrisk.plans import dashboard
    from txnrisk.sources import snapshots, storage

    root = storage.new_run_dir(spark, "dashboard")
    snapshots.publish(_gold(spark, data_dir), f"{root}/gold", allow_empty=True)
    return dashboard.dashboard_refresh(spark, f"{root}/gold", f"{root}/figures")


def arrival_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, Silver and Gold brought up to date one month of arrivals at a time."""
    from txnrisk.plans import refresh
    from txnrisk.sources import storage

    return refresh.arrival_month_refresh(
        spark,
        _raw(spark, data_dir),
        tables.read_merchants(spark, data_dir),
        storage.new_run_dir(spark, "monthly"),
    )


def bronze_upsert_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows merged into Bronze one arrival date at a time."""
    from txnrisk.plans import incremental
    from txnrisk.sources import storage

    return incremental.bronze_upsert_incremental(
        spark, _raw(spark, data_dir), storage.new_run_dir(spark, "bronze_incremental")
    )


# ---------------------------------------------------------------- streaming


def _raw_stream_source(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """The raw table as a stream source: its folder, or the data folder
    filtered to the table's single file."""
    from txnrisk.sources import storage

    path = tables.table_path(data_dir, tables.TXN_RAW)
    if storage.is_directory(spark, path):
        return path, None
    return data_dir, path.rsplit("/", 1)[1]


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table streamed into a deduplicated Bronze table."""
    from txnrisk.streaming import ingest

    source, glob = _raw_stream_source(spark, data_dir)
    return ingest.stream_bronze_ingest(spark, source, ingest.fresh_root(spark, "stream_bronze"), file_glob=glob)


def stream_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-by-month fraud counts kept current from the raw stream."""
    from txnrisk.streaming import ingest

    source, glob = _raw_stream_source(spark, data_dir)
    return ingest.stream_fraud_summary(spark, source, ingest.fresh_root(spark, "stream_summary"), file_glob=glob)


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts from history-free rules over the raw stream."""
    from txnrisk.streaming import ingest

    source, glob = _raw_stream_source(spark, data_dir)
    return ingest.stream_rule_alerts(
        spark,
        source,
        tables.read_merchants(spark, data_dir),
        ingest.fresh_root(spark, "stream_alerts"),
        file_glob=glob,
    )


# ---------------------------------------------------------------- generation, graphs, models


def synth_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic Bronze rows sized like the landed tables (same row, account
    and merchant counts), for load tests."""
    from pyspark.sql import functions as F

    from txnrisk.sources import synth

    sizes = (
        _raw(spark, data_dir)
        .agg(F.count(F.lit(1)).alias("n"))
        .first()["n"]
    )
    accounts = tables.read_accounts(spark, data_dir).count()
    merchants = tables.read_merchants(spark, data_dir).select("merchant_id").distinct().count()
    return synth.generate_transactions(
        spark, sizes, num_accounts=max(1, accounts), num_merchants=max(1, merchants)
    )


def fraud_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and merchants grouped into networks linked by fraud."""
    from txnrisk.operators import network

    return network.fraud_network_components(_stored_clean(spark, data_dir))


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of every Silver row from a trained classifier."""
    from txnrisk.operators import models

    return models.fraud_classifier(_silver(spark, data_dir))


def rule_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule weights fitted to the fraud labels."""
    from txnrisk.operators import models

    return models.rule_weight_fit(_scored(spark, data_dir))
