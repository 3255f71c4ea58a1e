"""The command-line job lookup."""

from __future__ import annotations

import pytest

from routewatch.__main__ import find_job
from routewatch.plans import enrichment, streams


def test_jobs_are_found_by_name():
    assert find_job("route_window_stress") is enrichment.route_window_stress
    assert find_job("stream_alert_feed") is streams.stream_alert_feed


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
