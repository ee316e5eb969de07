"""Fetch responses from the source API into the raw layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tallyhouse.functions.times import moment
from tallyhouse.operators.cursors import DELIVERIES_CURSOR, CursorStore
from tallyhouse.operators.upsert import greatest_id
from tallyhouse.sources.pages import COLLECTIONS, PAGE_SIZE
from tallyhouse.sources.service import Service
from tallyhouse.sources.warehouse import Layer
from tallyhouse.tables import API_PAGES, STAGED_SCANS, STG_CURSORS


def poll_source(
    service: Service, raw: Layer, staging: Layer, polled_at: datetime
) -> int:
    """Scan all three collections, land every response unchanged, and return the poll id.

    Deliveries are requested from the staging cursor up to ``polled_at``. Failed responses are landed
    too: staging rejects incomplete scans, leaving the cursor unchanged for the next poll.
    """
    since = CursorStore.read(staging.read(STG_CURSORS)).values[DELIVERIES_CURSOR]
    time_range = {
        "from": since.isoformat(" ", "seconds"),
        "to": polled_at.isoformat(" ", "seconds"),
    }
    params_by_collection = {
        collection: time_range if collection == "deliveries" else {}
        for collection in COLLECTIONS
    }
    poll_id = 1 + greatest_id(
        raw.read(API_PAGES).select("poll_id"),
        staging.read(STAGED_SCANS).select("poll_id"),
    )
    responses = service.scan(raw.spark, params_by_collection, PAGE_SIZE)
    raw.append(
        API_PAGES,
        responses.withColumns(
            {"poll_id": F.lit(poll_id), "polled_at": moment(polled_at)}
        ),
    )
    raw.publish()
    return poll_id
