"""The fetch job: request catalogue shards on executors and store all responses, even failures."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from pricetrail.plans.responses import TRANSIENT_STATUSES
from pricetrail.session import checkpoint
from pricetrail.sources.day_table import DatePartitionedTable

# An HTTP status and a body. Both are None if no response was received.
HttpResponse = tuple[int | None, str | None]

# Delay before each attempt. Four entries allow at most four attempts.
BACKOFF_SECONDS = (0, 2, 4, 8)

_RESPONSE_SCHEMA = (
    "shard_id bigint, source string, "
    "attempt int, fetched_at timestamp, http_status int, body string"
)


@dataclass(frozen=True)
class HttpGet:
    """Sends a GET request. Failures are returned, not raised, so they can be stored and validated."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30

    def __call__(self, url: str) -> HttpResponse:
        request = Request(url)
        for name, value in self.headers.items():
            # Avoid leaking credentials to another host on a redirect.
            request.add_unredirected_header(name, value)
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                # A file: URL has no status code.
                return response.status or 200, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None


def fetch_day(
    responses: DatePartitionedTable,
    shards: DataFrame,
    day: date,
    send_request: Callable[[str], HttpResponse] = HttpGet(),
    backoff_seconds: Sequence[float] = BACKOFF_SECONDS,
    max_connections: int = 8,
) -> bool:
    """Fetch the `source` URL of each `shard_id`, appending one row per attempt to `responses`.

    Timeouts, rate limits and server errors are retried with backoff. At most `max_connections`
    requests run concurrently. Returns whether every shard eventually returned HTTP 200.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples(index=False):
                yield pd.DataFrame(
                    (*shard, *attempt)
                    for attempt in _fetch_with_retries(
                        shard.source, send_request, backoff_seconds
                    )
                )

    repartitioned = shards.select("shard_id", "source").repartition(max_connections)
    # Checkpoint immediately so that a downstream failure never resends the requests.
    fetched = checkpoint(
        repartitioned.mapInPandas(fetch_partition, _RESPONSE_SCHEMA)
    ).withColumn("snapshot_date", lit(day))
    response_id = xxhash64("snapshot_date", "shard_id", "fetched_at", "attempt")
    responses.append(fetched.withColumn("response_id", response_id))
    return shards.join(
        fetched.where("http_status = 200"), "shard_id", "left_anti"
    ).isEmpty()


def _fetch_with_retries(
    url: str,
    send_request: Callable[[str], HttpResponse],
    backoff_seconds: Sequence[float],
) -> Iterator[tuple]:
    for attempt, delay in enumerate(backoff_seconds):
        time.sleep(delay)
        status, body = send_request(url)
        yield attempt, datetime.now(timezone.utc), status, body
        if status is not None and status not in TRANSIENT_STATUSES:
            return
