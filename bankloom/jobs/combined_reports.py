"""Land a combined asset report covering all logins."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame

from bankloom.operators.normalize import explode_asset_items
from bankloom.operators.validation import is_valid_when_serialized
from bankloom.operators.versions import latest
from bankloom.schema.documents import ASSET_ITEM
from bankloom.sources.stored_files import write_json_list

DAYS_REQUESTED = 731


def get_latest_valid_items(reports: DataFrame) -> DataFrame:
    """Return the latest valid item for each login across the fetched reports."""
    items = explode_asset_items(reports).filter(is_valid_when_serialized(ASSET_ITEM))
    return latest(items, ["item_id"], ["fetched_at", "fetch_id", "item_pos"]).select(
        *ASSET_ITEM.fields
    )


def land_report(
    items: DataFrame,
    folder: str,
    report_id: str,
    generated_at: datetime,
    days_requested: int = DAYS_REQUESTED,
) -> str:
    """Write items as a single JSON document, sorted by ``item_id``, and return the file name.

    Item ids must be unique. An existing report with the same timestamp is not overwritten.
    """
    file_name = f"asset_report_{generated_at:%Y%m%d%H%M%S}.json"
    header = dict(
        asset_report_id=report_id,
        date_generated=generated_at.isoformat(),
        days_requested=days_requested,
    )
    prefix, _, suffix = json.dumps({"report": {**header, "items": [None]}}).rpartition(
        "null"
    )
    write_json_list(
        items.select(*ASSET_ITEM.fields), "item_id", folder, file_name, prefix, suffix
    )
    return file_name
