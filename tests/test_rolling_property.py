"""The bucketed rolling scan equals a plain per-device loop, however it is split."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from hopwatch.operators import health as H


def brute_force(rows, seeds, gap):
    """Last three signals per device in seq order, float32 means, flag."""
    out = {}
    hist = {}
    last_ts = {}
    for seq, ip, s, n, ts in sorted(rows):
        h = hist.setdefault(ip, [seeds[ip]] if ip in seeds else [])
        if gap is not None and ip in last_ts and (ts - last_ts[ip]).total_seconds() > gap:
            h.clear()
        last_ts[ip] = ts
        h.append((np.float32(s), np.float32(n)))
        del h[:-3]
        acc_s = acc_n = np.float32(0)
        for a, b in h:
            acc_s = np.float32(acc_s + a)
            acc_n = np.float32(acc_n + b)
        mean_s = np.float32(np.float64(acc_s) / len(h))
        mean_n = np.float32(np.float64(acc_n) / len(h))
        out[seq] = ([float(a) for a, _ in h], float(mean_s), int(mean_s < 25 and mean_n > 65))
    return out


@pytest.mark.parametrize("buckets", [1, 2, 7, 50])
@pytest.mark.parametrize("variant", ["plain", "seeded", "idle"])
def test_bucketed_scan_matches_loop(spark, buckets, variant):
    rng = np.random.default_rng(buckets * 31 + len(variant))
    devices = ["hot"] * 60 + ["a", "b", "c", "d"] * 5 + ["solo"]
    start = datetime(2026, 3, 1)
    rows = []
    for i, ip in enumerate(rng.permutation(devices)):
        s = float(np.round(rng.choice([10, 24.3, 26.4, 80]) + rng.normal(0, 1), 1))
        n = float(np.round(rng.choice([10, 66, 90]) + rng.normal(0, 1), 1))
        ts = start + timedelta(seconds=int(i * 20 + rng.integers(-90, 90)))
        rows.append((int(i * 1000 + rng.integers(0, 999)), ip, s, n, ts))
    seeds = {"hot": (np.float32(10.0), np.float32(70.0)), "b": (np.float32(50.0), np.float32(5.0))} \
        if variant == "seeded" else {}
    gap = 60 if variant == "idle" else None
    df = spark.createDataFrame(rows, "seq long, ip string, signal_strength float, signal_noise float, sent_at timestamp")
    seed_df = spark.createDataFrame([(k, float(v[0]), float(v[1])) for k, v in seeds.items()],
                                    "ip string, signal_strength float, signal_noise float") if seeds else None
    got = H.rolling_signals(df, buckets=buckets, seeds=seed_df, idle_gap_seconds=gap).collect()
    want = brute_force(rows, seeds, gap)
    assert len(got) == len(want)
    for r in got:
        strengths, mean, flag = want[r.seq]
        assert r.strengths == strengths and r.avg_strength == mean and r.health_status == flag, r.seq
