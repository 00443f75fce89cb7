"""Replay archived posts through a streaming job in arrival order."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import Self
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    percentile_approx,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from earshot.filesystem import FileSystem
from earshot.functions.clock import BUCKET, DAY, MICROS_PER_SECOND
from earshot.functions.json_fields import json_literal
from earshot.operators.joins import repartition_small_scan
from earshot.sources.tables import get_batch_limit, stream_files
from earshot.streaming.job import StreamJob

_BYTES_PER_POST = 256
_QUANTILES = np.linspace(0, 1, 257)
_REPLAYED_MARKER = ".played"


@dataclass(frozen=True)
class Slice:
    """The `rows` received from `start` (inclusive) to `end` (exclusive), in epoch seconds."""

    start: int
    end: int
    rows: DataFrame


class Replay:
    """Splits `posts` into slices by arrival time and publishes them to `stream` one at a time.

    It creates about `slices` equally sized slices, or more if they would exceed the session's batch
    limit. With `daily`, it also splits at each UTC midnight. Only the rows and columns returned by
    `prune` are staged. Each slice starts and ends with a heartbeat, and the final heartbeat is
    `linger_seconds` after the end of the last bucket.

    Progress is recorded in the job's `folder`, so a later replay resumes with the posts received
    after that point. Use it as a context manager to clean up the staged posts.
    """

    def __init__(
        self,
        posts: DataFrame,
        folder: str,
        prune: Callable[[DataFrame], DataFrame] = lambda posts: posts,
        *,
        slices: int = 2,
        daily: bool = False,
        bucket_seconds: int = BUCKET,
        linger_seconds: int = 0,
    ):
        self._spark = posts.sparkSession
        self._inbox = f"{folder}/replay/inbox"
        self._waiting = f"{folder}/replay/{uuid4().hex}"
        self._files = FileSystem(self._spark, folder)
        self._files.make_folder(self._inbox)
        self._files.make_folder(self._waiting)

        # A slice's name encodes its start, its end and the last microsecond that it covers.
        slice_names = self._files.names(self._inbox)
        self._earlier = max(
            slice_names, key=lambda name: (_extent(name)[2], name), default=None
        )
        resume_micros = _extent(self._earlier)[2] + 1 if self._earlier else None
        if resume_micros is not None:
            posts = posts.filter(
                col("received_at") >= timestamp_micros(lit(resume_micros))
            )
        staged = prune(repartition_small_scan(posts))
        self._schema = staged.schema.toDDL()
        self.stream = stream_files(
            self._spark, self._inbox, self._schema, limited=False
        )

        count, self._last_instant, quantiles = _compute_arrival_stats(posts)
        self._cuts: list[int] = []
        if count:
            slices = max(
                slices, ceil(count * _BYTES_PER_POST / get_batch_limit(self._spark))
            )
            start = (
                quantiles[0]
                if resume_micros is None
                else resume_micros // MICROS_PER_SECOND
            )
            end = quantiles[-1] - quantiles[-1] % bucket_seconds + bucket_seconds
            splits = (
                np.interp(np.arange(1, slices) / slices, _QUANTILES, quantiles).astype(
                    int
                )
                + 1
            )
            midnights = range(start - start % DAY + DAY, end, DAY) if daily else ()
            self._cuts = sorted(
                {start, *splits[splits <= quantiles[-1]].tolist(), *midnights, end}
            )
            self._write_slices(staged, linger_seconds)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.discard(self._waiting)

    def deliver(self) -> Iterator[Slice]:
        """Publish each slice to `stream` and yield it. Process it before requesting the next.

        A slice left unfinished by an interrupted replay is yielded first.
        """
        if self._earlier and not self._earlier.endswith(_REPLAYED_MARKER):
            yield from self._play(self._earlier)
        for start, end in pairwise(self._cuts):
            name = (
                f"{start}_{end}_{min(end * MICROS_PER_SECOND - 1, self._last_instant)}"
            )
            self._files.publish(
                f"{self._waiting}/slices/start={start}", f"{self._inbox}/{name}"
            )
            yield from self._play(name)
            self._files.discard(f"{self._inbox}/{name}")

    def _play(self, slice_name: str) -> Iterator[Slice]:
        slice_df = self._spark.read.schema(self._schema).parquet(
            f"{self._inbox}/{slice_name}"
        )
        yield Slice(*_extent(slice_name)[:2], slice_df)
        self._files.make_folder(f"{self._inbox}/{slice_name}{_REPLAYED_MARKER}")

    def _write_slices(self, posts: DataFrame, linger_seconds: int) -> None:
        *starts, end = self._cuts
        heartbeat_rows = [
            *zip(starts, starts),
            *zip(starts, [*starts[1:], end + linger_seconds]),
        ]
        heartbeats = (
            self._spark.range(1, numPartitions=1)
            .select(
                explode(json_literal(heartbeat_rows, "ARRAY<ARRAY<BIGINT>>")).alias(
                    "beat"
                )
            )
            .select(col("beat")[0], timestamp_seconds(col("beat")[1]))
            .toDF("start", "received_at")
        )
        staged = posts.withColumn(
            "start", _find_slice_start(starts, unix_seconds("received_at"))
        )
        staged = staged.unionByName(heartbeats, allowMissingColumns=True)
        staged.write.partitionBy("start").parquet(f"{self._waiting}/slices")


def replay(job: StreamJob, posts: DataFrame, **options) -> None:
    """Run `job` over all `posts`, stopping and resuming it between slices. See `Replay`."""
    with Replay(posts, job.folder, job.essentials, **options) as feed:
        for _ in feed.deliver():
            job.catch_up(feed.stream)


def _extent(slice_name: str) -> list[int]:
    return [int(part) for part in slice_name.removesuffix(_REPLAYED_MARKER).split("_")]


def _compute_arrival_stats(
    posts: DataFrame,
) -> tuple[int, int | None, list[int] | None]:
    """Return the post count, latest arrival (microseconds) and arrival `_QUANTILES` (seconds)."""
    epoch_seconds = unix_seconds("received_at")
    fractions = ", ".join(map(str, _QUANTILES[1:-1]))
    interior = percentile_approx(epoch_seconds, expr(f"array({fractions})"))
    quantiles = concat(
        array(F.min(epoch_seconds)), interior, array(F.max(epoch_seconds))
    )
    return posts.agg(F.count("*"), unix_micros(F.max("received_at")), quantiles).first()


def _find_slice_start(starts: list[int], epoch_seconds: Column) -> Column:
    """Build a binary search expression that finds a row's slice start in the sorted `starts`."""
    if len(starts) == 1:
        return lit(starts[0]).cast("bigint")
    left = starts[: len(starts) // 2]
    right = starts[len(starts) // 2 :]
    left_branch = when(epoch_seconds < right[0], _find_slice_start(left, epoch_seconds))
    return left_branch.otherwise(_find_slice_start(right, epoch_seconds))
