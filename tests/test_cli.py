"""The command-line jobs, run in-process against the session the tests share."""

from __future__ import annotations

import json
import os
import tempfile

from jamlens import cli
from jamlens.plans import tables
from jamlens.sinks.warehouse import read_current


def test_weekly_load_then_requests(spark, sf01, capsys):
    root = tempfile.mkdtemp(prefix="cli-")
    landing = os.path.join(root, "landing")
    for r in tables.archives(spark, sf01).collect():
        target = os.path.join(landing, r["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(bytes(r["content"]))
    labels = os.path.join(sf01, "duplicate_labels.parquet")
    warehouse = os.path.join(root, "wh")
    assert cli.main(["weekly-load", "--landing", landing, "--labels", labels, "--warehouse", warehouse]) == 0
    assert "appended 535 rows" in capsys.readouterr().out
    assert read_current(spark, os.path.join(warehouse, "hourly_impact")).count() % 24 == 0
    assert cli.main(["refresh", "--warehouse", warehouse]) == 0
    out = os.path.join(root, "requests")
    assert cli.main(["requests", "--tables", sf01, "--start", "2024-03-01", "--end", "2024-05-31",
                     "--as-of", "2024-06-11", "--out", out]) == 0
    lines = [json.loads(line) for name in os.listdir(out) if name.endswith(".json")
             for line in open(os.path.join(out, name))]
    assert lines and all(x["unit"] == "IMPERIAL" for x in lines)
