"""Test database reads and loads, and running the daily job from the CLI."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import write_table
from wardlake import cli
from wardlake.jobs import JOBS

ADMISSIONS_SETUP_SQL = (
    'CREATE TABLE admissions ("admission_id" INT, "patient_id" INT, "ward_id" INT, "admission_time" TIMESTAMP, '
    '"discharge_time" TIMESTAMP)',
    "INSERT INTO admissions VALUES (1, 1, 1, '2026-03-01 06:00:00', '2026-03-02 18:00:00')",
)


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_list_command_describes_every_job(command_line, capsys):
    command_line("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)
