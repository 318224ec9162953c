"""Fetching forecast JSON from the forecast service on the executors.

One request per row of a request DataFrame (station, interval, parameters)
to the service endpoint the caller names.
Requests are spread over ``concurrency`` tasks, which caps the load put on
the service.  The transport is a function ``(url, params, timeout) ->
(status, body)``; the default uses the standard library.  With ``strict`` an
HTTP error status or a body that is not JSON fails the task, and so the job;
otherwise both are recorded and left to validation.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

TIMEOUT_SECONDS = 30

RESPONSE_SCHEMA = (
    "location_id bigint, city string, interval_start timestamp_ntz, interval_end timestamp_ntz, "
    "fetched_at timestamp_ntz, http_status int, body string"
)

Transport = Callable[[str, dict, float], tuple]


def urllib_transport(url: str, params: dict, timeout: float) -> tuple[int | None, str | None]:
    import urllib.error
    import urllib.parse
    import urllib.request

    query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None})
    try:
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (TimeoutError, urllib.error.URLError):  # too slow, refused or unreachable
        return None, None


def _is_json(body: str | None) -> bool:
    if body is None:
        return False
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


def fetch_forecasts(requests: DataFrame, url: str, transport: Transport | None = None,
                    timeout: float = TIMEOUT_SECONDS, concurrency: int = 8, strict: bool = True) -> DataFrame:
    """One response row per request row of ``request_params`` (plus ``city`` and ``interval_end``).

    ``fetched_at`` is the UTC wall-clock time the response arrived."""
    send = transport or urllib_transport
    param_cols = ("latitude", "longitude", "hourly", "start_date", "end_date", "timezone")

    def fetch(batches):
        import datetime as dt

        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                params = {c: (None if pd.isna(rec[c]) else rec[c]) for c in param_cols}
                status, body = send(url, params, timeout)
                if strict and (status != 200 or not _is_json(body)):
                    raise RuntimeError(f"forecast request failed for station {rec['location_id']}: status {status}")
                fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                out.append((rec["location_id"], rec["city"], rec["interval_start"], rec["interval_end"], fetched, status, body))
            yield pd.DataFrame(out, columns=["location_id", "city", "interval_start", "interval_end", "fetched_at", "http_status", "body"])

    cols = ["location_id", "city", "interval_start", "interval_end", *param_cols]
    return requests.select(*cols).repartition(concurrency).mapInPandas(fetch, RESPONSE_SCHEMA)
