"""Distributed boolean queries over hashed keys, using a few bits per key.

Keys are range-partitioned across owners. Each sender sorts and delta-encodes its keys, then sends
them to their owners in a Golomb code with a power-of-two divisor (Rice coding). An owner receives
the keys from all senders and returns one bit per key (Sanders, Schlag and Müller, 2013).

With very many owners, each message would hold a single key and compression would save nothing.
In that case keys are routed through *relays*. A relay merges several senders' messages for a wide
key range, caps duplicates of hot keys, forwards them as a single sender, and routes replies back.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, log, log2
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from earshot.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

MESSAGE_SCHEMA = (
    "sender bigint, owner bigint, size bigint, quotients binary, remainders binary"
)
_REPLY_SCHEMA = "sender bigint, owner bigint, size bigint, bitmap binary"

_DecisionFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Exchange:
    """An exchange that assigns each owner a range of `owner_range` keys.

    `mean_gap` is the expected delta between a sender's keys; it only affects the encoded size.
    If `onward` is set, each range has `relays` relays that forward its keys to that exchange.
    """

    owner_range: int
    mean_gap: float
    relays: int = 0
    onward: "Exchange | None" = None

    def relayed(self, sender_count: int, key_count: int, fan_out: int) -> Self:
        """Wrap this exchange in the fewest relay levels that cap a sender at `fan_out` messages."""
        if fan_out < 2:
            raise ValueError("the fan-out must be at least 2")
        owner_count = ceil(key_count / self.owner_range)
        if owner_count <= fan_out:
            return self
        branch_count = min(
            fan_out, ceil(owner_count ** (1 / ceil(log(owner_count, fan_out))))
        )
        relay_count = ceil(sender_count / branch_count)
        keys_per_branch = ceil(key_count / branch_count)
        merged_exchange = Exchange(
            self.owner_range, self.mean_gap * relay_count / sender_count
        )
        downstream = merged_exchange.relayed(relay_count, keys_per_branch, fan_out)
        relay_range = (
            ceil(keys_per_branch / downstream.owner_range) * downstream.owner_range
        )
        return Exchange(relay_range, self.mean_gap, relay_count, downstream)

    @property
    def _remainder_bits(self) -> int:
        return max(1, round(log2(self.mean_gap * log(2))))

    def messages(self, sender: int, keys: np.ndarray) -> pa.Table:
        """Encode sorted `keys` as one `MESSAGE_SCHEMA` row for each owner they map to."""
        owners, local_keys = np.divmod(keys, self.owner_range)
        offsets = run_offsets(owners)
        starts, sizes = offsets[:-1], np.diff(offsets)
        deltas = np.diff(local_keys, prepend=0)
        deltas[starts] = local_keys[starts]

        bit_width = self._remainder_bits
        unary_ends = lengths_to_offsets((deltas >> bit_width) + 1)
        unary = np.zeros(unary_ends[-1], np.uint8)
        unary[unary_ends[1:] - 1] = 1
        delta_bytes = deltas.astype("<i8").view(np.uint8).reshape(-1, 8)
        remainders = np.unpackbits(
            delta_bytes, axis=1, count=bit_width, bitorder="little"
        )
        return pa.table(
            {
                "sender": np.full(len(sizes), sender, np.int64),
                "owner": owners[starts],
                "size": sizes,
                "quotients": _pack_bits(unary, np.diff(unary_ends[offsets])),
                "remainders": _pack_bits(remainders.ravel(), sizes * bit_width),
            }
        )

    def keys(self, messages: pa.Table) -> np.ndarray:
        """Decode `messages` and return their keys, concatenated in message order."""
        sizes = messages["size"].to_numpy()
        bit_width = self._remainder_bits
        starts = lengths_to_offsets(sizes)[:-1]
        unary = RaggedArray.of(messages["quotients"])
        stop_positions = np.flatnonzero(np.unpackbits(unary.values).view(bool))
        quotients = np.diff(stop_positions, prepend=0) - 1
        quotients[starts] = stop_positions[starts] - 8 * unary.offsets[:-1]
        remainders = _unpack_bits(messages["remainders"], sizes * bit_width).reshape(
            -1, bit_width
        )
        deltas = quotients << bit_width
        for byte_index, byte in enumerate(
            np.packbits(remainders, axis=1, bitorder="little").T
        ):
            deltas |= byte.astype(np.int64) << 8 * byte_index
        prefix_sums = lengths_to_offsets(deltas)
        bases = messages["owner"].to_numpy() * self.owner_range - prefix_sums[starts]
        return prefix_sums[1:] + np.repeat(bases, sizes)

    def replies(
        self, messages: DataFrame, predicate: _DecisionFn, enough: int = 2
    ) -> DataFrame:
        """Return a reply `bitmap` for each message.

        `predicate` receives all of an owner's keys and returns one boolean per key. Its result
        must be the same for equal keys, and must not change once a key occurs `enough` times.
        """
        requests = messages.select("sender", "owner", "size", "quotients", "remainders")
        if self.onward:
            return self._relayed_replies(requests, predicate, enough)
        return requests.groupBy("owner").applyInArrow(
            lambda group: _build_reply(group, predicate(self.keys(group))),
            _REPLY_SCHEMA,
        )

    def _relayed_replies(
        self, requests: DataFrame, predicate: _DecisionFn, enough: int
    ) -> DataFrame:
        def forward_requests(group: pa.Table) -> pa.Table:
            forwarded_keys = cap_duplicates(np.sort(self.keys(group)), enough)
            return self.onward.messages(group["relay"][0].as_py(), forwarded_keys)

        def route_replies(group: pa.Table, replies: pa.Table) -> pa.Table:
            keys = self.keys(group)
            forwarded_keys = cap_duplicates(np.sort(keys), enough)
            return _build_reply(
                group,
                unpack_replies(replies.sort_by("owner"))[
                    np.searchsorted(forwarded_keys, keys)
                ],
            )

        relay = pmod(xxhash64("sender"), lit(self.relays))
        grouped_requests = requests.withColumn("relay", relay).groupBy("owner", "relay")
        replies = self.onward.replies(
            grouped_requests.applyInArrow(forward_requests, MESSAGE_SCHEMA),
            predicate,
            enough,
        )
        upstream_owner = expr(
            f"owner div {self.owner_range // self.onward.owner_range}"
        )
        grouped_replies = replies.withColumn("wide_owner", upstream_owner).groupBy(
            "wide_owner", "sender"
        )
        return grouped_requests.cogroup(grouped_replies).applyInArrow(
            route_replies, _REPLY_SCHEMA
        )


def cap_duplicates(keys: np.ndarray, max_copies: int) -> np.ndarray:
    """Keep at most `max_copies` occurrences of each key. `keys` must be sorted."""
    return np.delete(keys, np.flatnonzero(keys[max_copies:] == keys[:-max_copies]))


def unpack_replies(replies: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Unpack the reply bitmaps into one boolean array, in reply order."""
    return _unpack_bits(replies["bitmap"], replies["size"].to_numpy()).view(bool)


def _build_reply(requests: pa.Table, bits: np.ndarray) -> pa.Table:
    bitmaps = _pack_bits(bits, requests["size"].to_numpy())
    return requests.select(["sender", "owner", "size"]).append_column("bitmap", bitmaps)


def _pack_bits(bits: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack bit runs of the given `lengths`, padding each to a byte boundary."""
    offsets = lengths_to_offsets((lengths + 7) // 8)
    padded = np.zeros(8 * offsets[-1], np.uint8)
    padded[_payload_mask(offsets, lengths)] = bits
    return RaggedArray(np.packbits(padded), offsets).to_binary()


def _unpack_bits(column: pa.Array | pa.ChunkedArray, lengths: np.ndarray) -> np.ndarray:
    packed = RaggedArray.of(column)
    return np.unpackbits(packed.values)[_payload_mask(packed.offsets, lengths)]


def _payload_mask(byte_offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    is_payload = np.ones(8 * byte_offsets[-1], bool)
    is_payload[concat_ranges(8 * byte_offsets[:-1] + lengths, -lengths % 8)] = False
    return is_payload
