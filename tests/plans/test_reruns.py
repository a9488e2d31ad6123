"""Plans that write output are idempotent: a rerun leaves their tables and landed files unchanged."""

import inspect
import json
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from bankloom.plans.catalog import all_plans
from tests.support.frames import to_multiset

STORING_PLANS = {
    name: plan
    for name, plan in all_plans().items()
    if "output" in inspect.signature(plan).parameters
}


def read_stored_state(output_dir):
    """Read all warehouse tables and landed JSON lines under `output_dir` without using Spark."""
    state = {
        "landed": Counter(
            line
            for part in output_dir.rglob("part-*.json")
            for line in part.read_bytes().splitlines()
        )
    }
    for manifest_dir in output_dir.glob("*/_manifests"):
        for table, names in json.loads(max(manifest_dir.glob("*.json")).read_text())[
            "files"
        ].items():
            files = (manifest_dir.parent / name for name in names)
            state[manifest_dir.parent.name, table] = to_multiset(
                r for f in files for r in pq.ParquetFile(f).read().to_pylist()
            )
    return state


def test_discovers_plans_that_write_output():
    assert len(STORING_PLANS) > 40
