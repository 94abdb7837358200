import datetime as dt

from pyspark.sql import functions as F

from rows import raw_frame
from txnrisk.operators import cleaning, joins
from txnrisk.sources.schemas import CLEAN_COLUMNS, RAW_COLUMNS, RAW_SCHEMA

T0 = dt.datetime(2024, 3, 15, 10, 31, 0)


def test_dedup_keeps_earliest_arrival_even_if_invalid(spark):
    df = raw_frame(
        spark,
        [
            {"amount": "n/a", "received_at": T0},
            {"amount": "99.00", "received_at": T0 + dt.timedelta(hours=1)},
            {"transaction_id": "TXN_000000000002", "amount": "5.00"},
        ],
    )
    survivors = {r["transaction_id"]: r["amount"] for r in cleaning.dedup_transactions(df).collect()}
    assert survivors == {"TXN_000000000001": "n/a", "TXN_000000000002": "5.00"}
    assert cleaning.clean_transactions(df).count() == 1


def test_dedup_ties_break_by_columns_null_last_and_null_ids_form_one_group(spark):
    df = raw_frame(
        spark,
        [
            {"account_id": None},
            {"account_id": "ACC_00000009"},
            {"account_id": "ACC_00000002"},
            {"transaction_id": None, "amount": "1.00"},
            {"transaction_id": None, "amount": "2.00"},
        ],
    )
    out = {r["transaction_id"]: r for r in cleaning.dedup_transactions(df).collect()}
    assert len(out) == 2
    assert out["TXN_000000000001"]["account_id"] == "ACC_00000002"
    assert out[None]["amount"] == "1.00"


def test_exact_copies_collapse(spark):
    df = raw_frame(spark, [{}, {}, {"transaction_id": "TXN_000000000003"}])
    assert cleaning.dedup_transactions(df).count() == 2


def test_valid_bounds_are_strict(spark):
    amounts = ["0", "0.01", "999999.99", "1000000", None, "NaN", "-50"]
    df = raw_frame(spark, [{"transaction_id": f"T{i}", "amount": a} for i, a in enumerate(amounts)])
    kept = sorted(r["amount"] for r in cleaning.valid_transactions(cleaning.normalize_types(df)).collect())
    assert kept == [0.01, 999999.99]


def test_empty_ids_stay_but_null_ids_go(spark):
    df = raw_frame(
        spark,
        [{"transaction_id": "A", "account_id": ""}, {"transaction_id": "B", "account_id": None}],
    )
    kept = [r["transaction_id"] for r in cleaning.clean_transactions(df).collect()]
    assert kept == ["A"]


def test_time_feature_boundaries(spark):
    times = ["2024-03-15 21:59:59", "2024-03-15 22:00:00", "2024-03-16 05:59:59", "2024-03-17 06:00:00", None]
    dates = ["2024-03-15", "2024-03-15", "2024-03-16", "2024-03-17", None]
    df = raw_frame(
        spark,
        [
            {"transaction_id": f"T{i}", "transaction_timestamp": t, "transaction_date": d}
            for i, (t, d) in enumerate(zip(times, dates))
        ],
    )
    out = cleaning.time_features(cleaning.normalize_types(df)).orderBy("transaction_id").collect()
    assert [r["is_night"] for r in out] == [0, 1, 1, 0, 0]
    assert [r["day_of_week"] for r in out] == [6, 6, 7, 1, None]
    assert [r["is_weekend"] for r in out] == [0, 0, 1, 1, 0]


def test_clean_is_idempotent_on_its_text(spark, small_dir):
    from txnrisk.sources.tables import read_txn_raw

    clean = cleaning.clean_transactions(read_txn_raw(spark, small_dir))
    as_text = clean.select(
        *[
            F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c)
            if c == "transaction_timestamp"
            else (F.col(c) if c == "received_at" else F.col(c).cast("string").alias(c))
            for c in RAW_COLUMNS
        ]
    )
    again = cleaning.clean_transactions(spark.createDataFrame(as_text.rdd, RAW_SCHEMA))
    assert again.select(*CLEAN_COLUMNS).exceptAll(clean).count() == 0
    assert clean.exceptAll(again.select(*CLEAN_COLUMNS)).count() == 0


def test_rejected_rows_reconcile_with_input(spark):
    # made-up dirty rows for the test
    df = raw_frame(
        spark,
        [
            {},
            {},
            {"received_at": T0 + dt.timedelta(days=1), "amount": "11.00"},
            {"transaction_id": None},
            {"transaction_id": "B", "account_id": None},
            {"transaction_id": "C", "amount": "0.00"},
            {"transaction_id": "D"},
        ],
    )
    reasons = sorted(r["reason"] for r in cleaning.rejected_rows(df).collect())
    assert reasons == ["bad_amount", "duplicate", "duplicate", "null_account_id", "null_transaction_id"]
    rec = cleaning.cleaning_reconciliation(df, cleaning.clean_transactions(df)).first()
    assert (rec["input_rows"], rec["kept_rows"], rec["removed_rows"]) == (7, 2, 5)


def test_cleaning_before_and_after_a_cutoff_on_arrival_agree(spark, small_dir):
    import datetime as dt

    from txnrisk.sources import tables

    raw = tables.read_txn_raw(spark, small_dir)
    early = F.col("received_at") < F.lit(dt.datetime(2024, 3, 1)).cast("timestamp_ntz")
    first, last = cleaning.clean_transactions(raw.where(early)), cleaning.clean_transactions(raw).where(early)
    assert first.exceptAll(last).isEmpty() and last.exceptAll(first).isEmpty() and not first.isEmpty()


def test_clean_rows_are_stored_once_with_their_rejection_reasons(spark, monkeypatch):
    stored = []
    cut = cleaning.cut_lineage
    monkeypatch.setattr("txnrisk.operators.joins.ROWS_PER_TASK", 2)
    monkeypatch.setattr(cleaning, "cut_lineage", lambda df, name: stored.append(df.columns) or cut(df, name))
    # made-up rows for the test: one id with many copies, the earliest of them invalid
    rows = [{"transaction_id": "A", "amount": "0", "received_at": T0 - dt.timedelta(days=1)}]
    rows += [{"transaction_id": "A"}] * 7 + [{"transaction_id": "B"}]
    raw = raw_frame(spark, rows).withColumn("row", F.monotonically_increasing_id()).localCheckpoint()
    clean, rejected = cleaning.sort_out(raw, "row")
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_amount"] + ["duplicate"] * 7
    assert [r["transaction_id"] for r in clean.collect()] == ["B"]
    assert len(stored) == 1 and set(CLEAN_COLUMNS) < set(stored[0])


def test_only_rows_that_share_an_id_are_grouped(spark, monkeypatch):
    ids = ["A", "B", "B", None, None, "C"]
    raw = raw_frame(spark, [{"transaction_id": i, "amount": str(n)} for n, i in enumerate(ids)])
    once, repeated = joins.by_repetition(raw, "transaction_id")
    assert sorted(r["amount"] for r in once.collect()) == ["0", "5"]
    assert sorted(r["amount"] for r in repeated.collect()) == ["1", "2", "3", "4"]
    kept = {r["amount"] for r in cleaning.dedup_transactions(raw).collect()}
    monkeypatch.setattr(joins, "MAX_REPEATED_KEYS", 1)
    assert joins.by_repetition(raw, "transaction_id")[0].isEmpty()
    assert kept == {r["amount"] for r in cleaning.dedup_transactions(raw).collect()} == {"0", "1", "3", "5"}
