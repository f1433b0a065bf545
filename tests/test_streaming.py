"""Streaming monitors and ingestion equal their batch counterparts."""

from datetime import datetime, timedelta

from tallyspark.operators import funnel as FN
from tallyspark.sources.tables import SCHEMAS
from tallyspark.streaming.ingest import ingest_events

T0 = datetime(2024, 3, 1, 12)


def _ev(i, user, name, hours, late_s=5):
    ts = T0 + timedelta(hours=hours)
    return (i, user, name, ts, ts + timedelta(seconds=late_s), "ios", "1.0", None, None)


def _rows():
    rows, i = [], 0
    for user in range(1, 41):
        reach = user % 7
        for k, step in enumerate(FN.ONBOARDING_STEPS[:reach]):
            i += 1
            rows.append(_ev(i, user, step.upper() if user % 3 == 0 else step, user * 5 + k))
        if reach:
            rows.append(_ev(i, user, FN.ONBOARDING_STEPS[max(reach - 1, 0)], user * 5 + reach - 1, late_s=600))
    rows.append(_ev(10_000, 999, "app_install", 24 * 60))  # moves the watermark past every window
    rows.append(_ev(10_001, None, "app_install", 3))         # anonymous row: ignored
    return rows


def _slices(spark, folder, schema, rows, parts):
    """Write ``rows`` in order of receipt, as files that a stream reads one by one."""
    at = schema.names.index("received_ts") if "received_ts" in schema.names else schema.names.index("exposed_ts")
    rows = sorted(rows, key=lambda r: r[at])
    size = -(-len(rows) // parts)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], schema).coalesce(1).write.mode("append").parquet(folder)


def _counts(found, key):
    return {r[key]: tuple(r[f"s{k}"] for k in range(6)) for r in found.collect()}


def test_event_ingest_quarantines_and_deduplicates(spark, scratch):
    rows = _rows() + [(20_000, 5, "login", datetime(2023, 12, 31), datetime(2024, 1, 1), "ios", "1", None, None),
                      (20_001, 5, "login", datetime(2026, 1, 1), datetime(2024, 5, 1), "ios", "1", None, None)]
    df = spark.createDataFrame(rows, SCHEMAS["app_events"])
    df.coalesce(1).write.parquet(f"{scratch}/src")
    clean = ingest_events(spark, f"{scratch}/src", f"{scratch}/t")
    ids = [r.event_id for r in clean.select("event_id").collect()]
    assert len(ids) == len(set(ids))
    assert 10_001 not in ids and 20_000 not in ids and 20_001 not in ids
    first = {r.event_id: r.received_ts for r in clean.collect()}
    raw_first = {}
    for r in rows:
        if r[1] is not None and r[0] not in (20_000, 20_001):
            raw_first[r[0]] = min(raw_first.get(r[0], r[4]), r[4])
    assert first == raw_first
    assert set(clean.select("event_name").distinct().toPandas()["event_name"]) <= set(FN.ONBOARDING_STEPS)
    quarantine = spark.read.parquet(f"{scratch}/t/quarantine")
    assert quarantine.count() == 3
    again = ingest_events(spark, f"{scratch}/src", f"{scratch}/t")
    assert again.count() == len(ids)
