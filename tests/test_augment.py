"""Augmentation and sampling: laws, tolerances, reproducibility (checked over the labelled table)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from helpers import record
from connwatch import spec
from connwatch.operators import augment, records
from connwatch.sources.tables import Tables


@pytest.fixture(scope="module")
def conn(spark, medium):
    return Tables(spark, medium).conn_records()


def test_device_names(spark):
    df = spark.createDataFrame([(7,), (1234,)], "k int")
    assert [r[0] for r in df.select(augment.device_name(F.col("k"))).collect()] == ["device_007", "device_1234"]


def test_assign_devices_uniform_and_stable(spark, conn):
    a = augment.assign_devices(conn.select("record_id"), 10, 42)
    n = a.count()
    shares = {r["device_id"]: r["count"] / n for r in a.groupBy("device_id").count().collect()}
    assert set(shares) == {f"device_{i:03d}" for i in range(1, 11)}
    assert all(abs(s - 0.1) <= 4 / math.sqrt(n) for s in shares.values())
    b = augment.assign_devices(conn.select("record_id").repartition(7), 10, 42)
    assert a.exceptAll(b).count() == 0


def test_jitter_counts_laws(spark, conn):
    src = conn.select("record_id", *spec.JITTERED_COUNTS)
    out = augment.jitter_counts(src, 42).alias("o").join(src.alias("s"), "record_id")
    for c in spec.JITTERED_COUNTS:
        o, s = F.col(f"o.{c}"), F.col(f"s.{c}")
        bad = out.where((s.isNull() != o.isNull()) | (o < F.floor(s * 0.9)) | (o > F.floor(s * 1.1)) |
                        ((s == 0) & (o != 0)) | ((s == 1) & ~o.isin(0, 1)))
        assert bad.count() == 0, c
    big = out.where(F.col("s.src_bytes") >= 1000).agg(F.avg(F.col("o.src_bytes") / F.col("s.src_bytes"))).first()[0]
    assert big is None or abs(big - 1) <= 0.01


def test_jitter_rates_laws(spark, conn):
    src = conn.select("record_id", *spec.RATE_FEATURES)
    out = augment.jitter_rates(src, 42).alias("o").join(src.alias("s"), "record_id")
    for c in spec.RATE_FEATURES:
        o, s = F.col(f"o.{c}"), F.col(f"s.{c}")
        bad = out.where((s.isNull() != o.isNull()) | (o < 0) | (o > 1) | (F.abs(o - s) > 0.055 + 1e-9) |
                        (F.abs(o * 100 - F.round(o * 100)) > 1e-6) | ((s == 0) & (o > 0.05)) | ((s == 1) & (o < 0.95)))
        assert bad.count() == 0, c
    mid = out.where(F.col("s.same_srv_rate").between(0.1, 0.9)).agg(
        F.avg(F.col("o.same_srv_rate") - F.col("s.same_srv_rate"))).first()[0]
    assert abs(mid) <= 0.005


def test_resample_categories_rate_and_domain(spark, conn):
    domains = records.DomainIndex(conn)
    values = {r["column_name"]: list(r["domain"]) for r in records.category_domains(conn).collect()}
    out = augment.resample_categories(conn.select("record_id", *spec.CATEGORICAL), domains, 42).alias("o")
    j = out.join(conn.alias("s"), "record_id")
    for c in spec.CATEGORICAL:
        k = len(values[c])
        assert j.where(~F.col(f"o.{c}").isin(values[c]) & ~F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}"))).count() == 0
        nn = j.where(F.col(f"s.{c}").isNotNull())
        r = nn.count()
        changed = nn.where(F.col(f"o.{c}") != F.col(f"s.{c}")).count() / r
        assert abs(changed - 0.2 * (1 - 1 / k)) <= 4 / math.sqrt(r)


def test_enforce_label_rules(spark):
    df = spark.createDataFrame([(1, "smurf", 99), (2, "smurf", 100), (3, "neptune", 5), (4, "smurf", None)],
                               "record_id long, label string, count long")
    out = {r["record_id"]: r["count"] for r in augment.enforce_label_rules(df, 42).collect()}
    assert 100 <= out[1] <= 499 and out[2] == 100 and out[3] == 5 and out[4] is None


def test_augment_ratio_zero_is_identity(spark, conn):
    rows = conn.select("record_id", *spec.RECORD_COLUMNS)
    out = augment.augment_records(rows, records.DomainIndex(conn), 0.0, 42)
    assert out.where("synthetic").count() == 0
    assert out.drop("synthetic").exceptAll(rows).count() == 0


def test_augment_share_and_labels(spark, conn):
    rows = conn.select("record_id", *spec.RECORD_COLUMNS)
    out = augment.augment_records(rows, records.DomainIndex(conn), 0.5, 42)
    n = out.count()
    share = out.where("synthetic").count() / n
    assert abs(share - 0.5) <= 4 / math.sqrt(n)
    j = out.alias("o").join(rows.alias("s"), "record_id")
    assert j.where(~F.col("o.label").eqNullSafe(F.col("s.label"))).count() == 0
    low = j.where(~F.col("synthetic") & (F.col("s.label") == "smurf") & (F.col("s.count") < 100))
    assert low.where(F.col("o.count") != F.col("s.count")).count() == 0


def test_balanced_sample_shares_and_classes(spark, conn):
    n = 20000
    s = augment.balanced_sample(conn, n, 42)
    assert s.count() == n and s.select("draw_id").distinct().count() == n
    attack = s.where(F.col("class") == "attack").count()
    assert abs(attack / n - 0.5) <= 4 / math.sqrt(n)
    j = s.join(conn.select("record_id", records.class_of().alias("c")), "record_id")
    assert j.where(F.col("c") != F.col("class")).count() == 0
    again = augment.balanced_sample(conn.repartition(5), n, 42)
    assert s.exceptAll(again).count() == 0


def test_balanced_sample_empty_class(spark):
    df = spark.createDataFrame([record(label="normal") | {"record_id": 1}], "record_id long, " + ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in spec.record_struct().fields))
    with pytest.raises(augment.EmptyClassError):
        augment.balanced_sample(df, 10, 42)


def test_large_domains_resample_by_join_with_same_laws(spark, conn):
    index = records.DomainIndex(conn)
    assert isinstance(index, records.DomainIndex)
    literal = {r["column_name"]: list(r["domain"]) for r in records.category_domains(conn).collect()}
    src = conn.select("record_id", *spec.CATEGORICAL)
    by_join = augment.resample_categories(src, index, 42)
    by_literal = augment.resample_categories(src, literal, 42)
    assert by_join.exceptAll(by_literal).count() == 0 and by_join.count() == src.count()
    rows = conn.select("record_id", *spec.RECORD_COLUMNS)
    a = augment.augment_records(rows, index, 0.5, 42)
    b = augment.augment_records(rows, literal, 0.5, 42)
    assert a.exceptAll(b.select(*a.columns)).count() == 0


def test_balanced_table_perturbs_only_the_synthetic_rows(spark, conn):
    n = 6000
    table = augment.augmented_balanced_table(conn, n).cache()
    assert table.count() == n and table.select("draw_id").distinct().count() == n
    drawn = table.alias("t").join(conn.alias("c"), "record_id")
    assert drawn.count() == n
    assert drawn.where(~F.col("t.label").eqNullSafe(F.col("c.label"))).count() == 0
    assert table.where(records.class_of() == "attack").count() / n == pytest.approx(0.5, abs=0.03)
    assert table.where("synthetic").count() / n == pytest.approx(0.5, abs=0.03)
    changed = F.lit(False)
    for c in spec.FEATURES:
        changed = changed | ~F.col(f"t.{c}").eqNullSafe(F.col(f"c.{c}"))
    assert drawn.where(changed & ~F.col("synthetic")).count() == 0
    assert drawn.where(changed & F.col("synthetic")).count() > 0.4 * n
    for c in spec.CATEGORICAL:
        assert table.select(c).distinct().exceptAll(conn.select(c).distinct()).count() == 0
    # Draws of the same record are perturbed independently.
    repeated = table.where("synthetic").groupBy("record_id").agg(
        F.count("*").alias("n"), F.countDistinct("src_bytes", "same_srv_rate", "service").alias("kinds"))
    assert repeated.where("n > 2 and kinds = 1").count() < 0.2 * repeated.where("n > 2").count()
