"""Hand-sized creators that sit on every threshold edge of the features,
bands, votes and points, with values worked out by hand."""

import datetime as dt

import pytest

from creatorlens.operators import features, labels
from creatorlens.sources.tables import CHANNELS, VIDEOS

START = dt.datetime(2025, 1, 1)

# Made-up channels: (id, subscribers, videos as (hours after start, views, likes, comments)).
CASES = {
    "c1": (49999, [(0, 9999, 500, 100), (168, 19999, 1000, 200), (336, 59999, 3000, 600)]),
    "c2": (1000000, [(0, 999, 5, 0)]),
    "c3": (10000, []),
    "c4": (None, [(23, 99, 3, 0), (49, 0, 0, 0), (None, 0, 0, 0)]),
    "c5": (9999, [(0, 99, 3, 0), (359, 99, 3, 0)]),
    "c6": (100000, [(0, 999, 30, 0), (672, 19999, 600, 0)]),
    "c7": (999999, [(0, 999, 5, 0), (24, 999, 5, 0)]),
}

# avg_views, std_views, rate, er_stability, consistency, posts/week, loyalty,
# size, er_band, votes (engagement, loyalty, consistency, cadence, micro;
# '-' abstains), match, points, roi.
EXPECTED = {
    "c1": (29999, 26457.513111, 0.06, 0, 0.666667, 1.5, 0.59998, "micro", "high", "11111", 1, 5, 2),
    "c2": (999, 0, 0.005, 0, 1, 0, 0.000999, "mega", "low", "0010-", 0, 0, 0),
    "c3": (0, 0, 0, 0, 0, 0, 0, "micro", "0", "00-0-", 0, 1, 0),
    "c4": (33, 57.157677, 0.01, 0.017321, 0.333333, 2, 10, "nano", "low", "-1-1-", 1, 2, 1),
    "c5": (99, 0, 0.03, 0, 1, 1, 0.0099, "nano", "medium", "-011-", 1, 2, 1),
    "c6": (10499, 13435.028843, 0.03, 0, 0.5, 0.5, 0.104989, "mid", "medium", "-----", 1, 1, 0),
    "c7": (999, 0, 0.005, 0, 1, 2, 0.000999, "mid", "low", "0011-", 1, 1, 0),
}


def _iso(hours):
    return None if hours is None else (START + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%SZ")


@pytest.fixture(scope="module")
def creators(spark):
    collected = dt.datetime(2025, 6, 1)
    channels = [(cid, cid.upper(), "", "", "US", "2020-01-01T00:00:00Z", subs, 0, 0, False, "", collected, "finance")
                for cid, (subs, _) in CASES.items()]
    videos = []
    for cid, (_, vids) in CASES.items():
        for i, (h, v, l, c) in enumerate(vids):
            videos.append((f"{cid}v{i}", cid, "", "", _iso(h), "1", [], "", "hd", v, l, c, collected))
    # A video of a channel that is not collected must not count anywhere.
    videos.append(("zzv0", "zz", "", "", _iso(5), "1", [], "", "hd", 10**9, 10**9, 0, collected))
    ch = spark.createDataFrame(channels, CHANNELS)
    vd = spark.createDataFrame(videos, VIDEOS)
    feats = features.creator_features(ch, vd)
    votes = labels.match_votes(feats)
    points = labels.roi_points_table(feats)
    rows = {r["channel_id"]: r for r in feats.collect()}
    v = {r["channel_id"]: r for r in votes.collect()}
    p = {r["channel_id"]: r for r in points.collect()}
    return rows, v, p


@pytest.mark.parametrize("cid", sorted(CASES))
def test_hand_case(creators, cid):
    rows, votes, points = creators
    assert "zz" not in rows
    r, v, p = rows[cid], votes[cid], points[cid]
    exp = EXPECTED[cid]
    got = (r["avg_views"], r["std_views"], r["avg_engagement_rate"], r["er_stability"], r["view_consistency"],
           r["posts_per_week"], r["subscriber_view_ratio"])
    assert got == pytest.approx(exp[:7], abs=1e-6)
    assert (r["size_band"], r["er_band"]) == exp[7:9]
    cast = "".join("-" if v[c] is None else str(v[c]) for c in labels.VOTE_COLUMNS)
    assert cast == exp[9]
    assert (r["match_quality"], p["points"], r["roi_band"]) == exp[10:]
