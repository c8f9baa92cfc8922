"""The command line runs queries and writes the report."""

from __future__ import annotations

import os
import uuid

from daywatch.__main__ import main
from daywatch.plans import report

from .conftest import data_dir


def test_query_command(spark, capsys):
    assert main(["query", "top_void_rate_stores", "--base", data_dir("sf0.001"), "--as-of", "2024-03-01"]) == 0
    assert "void_share" in capsys.readouterr().out


def test_report_command_writes_tables(spark, scratch_dir):
    out = os.path.join(scratch_dir, f"cli-{uuid.uuid4().hex[:8]}")
    base = data_dir("sf0.001")
    assert main(["report", "--base", base, "--out", out, "--as-of", "2024-03-01", "--regions", "UK,DE"]) == 0
    status = report.read_status(spark, out).collect()
    assert sorted({r.region for r in status}) == ["DE", "UK"]
    assert len(status) == 24
