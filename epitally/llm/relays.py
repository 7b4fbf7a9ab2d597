"""Multi-hop request/reply routing from corpus blocks to the partitions of a key space.

The numbers of blocks and partitions both grow with the corpus, so direct all-to-all messages would
shrink until each held a single key. Instead, a sender addresses a bounded number of partition
ranges. A relay merges the messages from a few senders for one range, about one block of data, and
splits them into narrower ranges until each range is a single partition. Replies follow the same
route in reverse.
"""

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

ADDRESS_FIELDS = [("block", pa.int64()), ("part", pa.int64())]
REPLY_SCHEMA = pa.schema([*ADDRESS_FIELDS, ("reply", pa.binary())])


class Hop(NamedTuple):
    """One routing step to ``parts`` partitions, where a message's ``part`` covers ``span`` of them."""

    parts: int
    fan_out: int
    span: int

    @classmethod
    def first(cls, num_partitions: int, max_fan_out: int) -> "Hop":
        """Return the first hop of the shortest route with at most ``max_fan_out`` messages per sender."""
        num_hops = next(n for n in count(1) if max_fan_out**n >= num_partitions)
        fan_out = next(n for n in count(1) if n**num_hops >= num_partitions)
        return cls(num_partitions, fan_out, span=fan_out ** (num_hops - 1))


class RelayService(NamedTuple):
    """Callbacks that answer messages at a partition, forward them at a relay and return the replies.

    ``forward`` receives the next hop, the relay id and the relay's messages. ``hand_back`` receives
    that hop, the same messages in the same order, and the replies to the forwarded messages.
    """

    answer: Callable[[pa.Table], pa.Table]
    forward: Callable[[Hop, int, pa.Table], pa.Table]
    hand_back: Callable[[Hop, pa.Table, pa.Table], pa.Table]


def route_messages(messages: DataFrame, hop: Hop, service: RelayService) -> DataFrame:
    """Route messages addressed for ``hop`` and return one :data:`REPLY_SCHEMA` row per message."""
    reply_schema = from_arrow_schema(REPLY_SCHEMA)
    if hop.span == 1:
        return messages.groupBy("part").applyInArrow(service.answer, reply_schema)
    next_hop = hop._replace(span=hop.span // hop.fan_out)
    with_relay = messages.withColumn("relay", expr(f"block DIV {hop.fan_out}"))

    def group_by_relay() -> GroupedData:
        """Build an identical plan on each call so that both directions reuse one shuffle."""
        return with_relay.toDF(*with_relay.columns).groupBy("relay", "part")

    def forward_messages(relay_messages: pa.Table) -> pa.Table:
        return service.forward(
            next_hop,
            relay_messages["relay"][0].as_py(),
            relay_messages.sort_by("block"),
        )

    def return_replies(relay_messages: pa.Table, replies: pa.Table) -> pa.Table:
        return service.hand_back(next_hop, relay_messages.sort_by("block"), replies)

    next_hop_replies = route_messages(
        group_by_relay().applyInArrow(forward_messages, messages.schema),
        next_hop,
        service,
    )
    next_hop_replies = next_hop_replies.withColumn(
        "range", expr(f"part DIV {hop.fan_out}")
    )
    cogrouped = group_by_relay().cogroup(next_hop_replies.groupBy("block", "range"))
    return cogrouped.applyInArrow(return_replies, reply_schema)
