"""The current value of each member and quarter, and the jobs that start from it."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from plenaria import jobs
from plenaria.plans import analysis

JOBS = [
    "alignment_quarterly_latest",
    "alignment_forecast",
    "alignment_party_outliers",
    "member_alignment_change",
    "member_alignment_trend",
    "state_alignment_quarterly",
    "party_switch_alignment",
    "alignment_clusters",
    "party_alignment_shift",
]


def test_only_rows_of_the_most_recent_load_count(spark):
    q1, q2, old, new = date(2024, 1, 1), date(2024, 4, 1), datetime(2024, 5, 1), datetime(2024, 6, 1)
    fact = spark.createDataFrame(
        [(1, q1, 90, old), (1, q1, 40, new), (1, q1, 50, new), (1, q2, 70, old),
         (None, q1, 10, new), (None, q1, 20, old), (2, None, 30, new), (2, None, 30, new)],
        "id int, trimestre date, perc_governismo_trimestre int, data_carga timestamp_ntz",
    )
    assert {tuple(r) for r in analysis.quarterly_latest(fact).collect()} == {
        (1, q1, new, 50, 2), (1, q2, old, 70, 1), (None, q1, new, 10, 1), (2, None, new, 30, 2),
    }


@pytest.mark.parametrize("name", JOBS)
def test_no_group_for_every_load(spark, sf0001, monkeypatch, capsys, name):
    """Groups per member, quarter and load would be nearly as many as the raw rows."""
    monkeypatch.setattr(jobs.models, "alignment_forecast", lambda latest: latest)
    monkeypatch.setattr(jobs.models, "alignment_clusters", lambda latest, party: latest)
    getattr(jobs, name)(spark, sf0001).explain()
    keys = re.findall(r"Aggregate\(keys?=\[([^\]]*)\]", capsys.readouterr().out)
    assert any("trimestre" in k for k in keys)
    assert not [k for k in keys if "trimestre" in k and "data_carga" in k]
