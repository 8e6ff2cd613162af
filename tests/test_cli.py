"""The command-line job runner."""

import pytest

from panelkit.__main__ import find_job, main, parse_value


def test_values_are_parsed():
    assert parse_value("regions", "A,B") == ["A", "B"]
    assert parse_value("regions", "") == []
    assert parse_value("year", "2019") == 2019
    assert parse_value("metric", "CO2_Total") == "CO2_Total"


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_runs_a_job(spark, data_root, capsys):
    main(["kpi_summary", f"{data_root}/sf0.001", "--param", "year=2015", "--param", "regions=", "--show", "5"])
    out = capsys.readouterr().out
    assert "value_text" in out and "Global" in out
