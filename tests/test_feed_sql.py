"""Release-feed and forecast-record jobs against their reference SQL (sf0.01)."""

from __future__ import annotations

import pytest
from panelcast.jobs import releases as rjobs
from panelcast.jobs import releases_sql as rsql


def test_approx_distinct_within_error(spark, root, duck_root):
    got = {
        r["state"]: r["series_estimate"]
        for r in rjobs.approx_distinct_series_by_state(spark, root).collect()
    }
    exact = dict(
        duck_root.execute(
            "WITH " + rsql.VALID_POSTINGS_CTE
            + " SELECT upper(trim(state, ' ')), count(DISTINCT series_id) FROM valid GROUP BY 1"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n
