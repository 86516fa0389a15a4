"""Made-up API responses for the reader tests, served through the readers' pluggable transport.

``scenario_transport("<scenario>|<folder>")`` answers every request from the named scenario and
records each call as a file in ``<folder>``, so tests can count requests made on the executors.
"""

from __future__ import annotations

import os
import uuid


def _record_call(folder: str, params: dict) -> int:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, uuid.uuid4().hex), "w") as f:
        f.write(repr(sorted(params.items())))
    return len(os.listdir(folder))


def _rows(prefix: str, n: int) -> list[dict]:
    return [{"DataId": i, "Label": f"{prefix}{i}"} for i in range(n)]


def scenario_transport(arg: str):
    scenario, folder = arg.split("|", 1)

    def get(url: str, params: dict, timeout: float) -> dict:
        calls = _record_call(folder, params)
        page = int(params.get("page", 1))
        if scenario == "odata_ok":
            countries = params.get("$filter", "").count("SpatialDim eq")
            return {"value": [{"Id": i, "SpatialDim": "X"} for i in range(countries)]}
        if scenario == "no_value":
            return {"odata.context": "nothing here"}
        if scenario == "paged_empty_second":
            return {"Data": _rows("p1-", 2) if page == 1 else ([] if page == 2 else _rows("p3-", 2)), "TotalPages": 3}
        if scenario in ("paged_missing_total", "paged_null_total", "paged_zero_total"):
            body = {"Data": _rows(f"p{page}-", 2)}
            if scenario == "paged_null_total":
                body["TotalPages"] = None
            if scenario == "paged_zero_total":
                body["TotalPages"] = 0
            return body
        if scenario == "paged_three":
            return {"Data": _rows(f"p{page}-", 2), "TotalPages": 3}
        if scenario == "flaky":
            if calls <= 2:
                raise ConnectionError("made-up transient failure")
            return {"value": [{"Id": 1}]}
        if scenario == "down":
            raise ConnectionError("made-up permanent failure")
        raise ValueError(f"unknown scenario {scenario}")

    return get


def stored_transport(folder: str):
    """Answers requests from the records of a stored snapshot."""
    import json

    import pyarrow.dataset as ds

    def records(table: str, code: str) -> list[dict]:
        stored = ds.dataset(f"{folder}/{table}.parquet", format="parquet").to_table().to_pylist()
        return [json.loads(r["record"]) for r in sorted(stored, key=lambda r: r["row_pos"]) if r["indicator_code"] == code]

    def get(url: str, params: dict, timeout: float) -> dict:
        if "indicatorIds" in params:
            return {"Data": records("survey_records", params["indicatorIds"]) if int(params["page"]) == 1 else [], "TotalPages": 1}
        # One batch of countries asks for all of them here, so the filter needn't be read.
        return {"value": records("estimate_records", url.rstrip("/").rsplit("/", 1)[-1])}

    return get
