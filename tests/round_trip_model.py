"""Event-by-event reference model of the receipt round trip. Only validation and matching are delegated to plain SQL."""

from __future__ import annotations

import pyarrow as pa

PENDING = ("U", "E")


def _lines(event: dict, *statuses: str) -> list[tuple[tuple[int, int], dict]]:
    keyed_lines = [
        ((event["event_id"], line_pos), line or {})
        for line_pos, line in enumerate(event["receipt_lines"], start=1)
    ]
    return [
        (line_key, line)
        for line_key, line in keyed_lines
        if not statuses or line.get("status") in statuses
    ]


def _key(event: dict, line: dict) -> tuple:
    return event["receipt_header"]["receipt_num"], *map(
        line.get, ("po_num", "line_num", "shipment_num")
    )


def _close(event: dict, status: str) -> None:
    event["status"] = event["receipt_header"]["status"] = status
    if status == "E":
        event["attempts"] = (event["attempts"] or 0) + 1
