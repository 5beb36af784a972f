import os

import pytest

from creatorlens.operators import features, snapshots
from creatorlens.plans import features as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.current_channels, snapshots.CURRENT_CHANNELS_SQL, ["channel_id"]),
    (jobs.current_videos, snapshots.CURRENT_VIDEOS_SQL, ["video_id"]),
    (jobs.recent_videos, snapshots.RECENT_VIDEOS_SQL, ["video_id"]),
    (jobs.engagement_features, features.ENGAGEMENT_FEATURES_SQL, ["channel_id"]),
    (jobs.posting_frequency, features.POSTING_FREQUENCY_SQL, ["channel_id"]),
    (jobs.loyalty_and_bands, features.LOYALTY_AND_BANDS_SQL, ["channel_id"]),
    (jobs.creator_table, features.CREATOR_FEATURES_SQL, ["channel_id"]),
    (jobs.match_votes, features.MATCH_VOTES_SQL, ["channel_id"]),
    (jobs.roi_points, features.ROI_POINTS_SQL, ["channel_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, key):
    root = os.path.join(data_root, folder)
    assert_same(job(spark, root), sql, root, key=key, tol=1e-9)
