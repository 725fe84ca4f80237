"""The command line finds every job and lists it."""

from __future__ import annotations

from strata.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    registry = jobs()
    assert {"seller_commission", "daily_report_lines", "keyword_frequency", "rental_facts"} <= set(registry)
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(registry)
