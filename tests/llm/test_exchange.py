import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm.exchange import Exchange, unpack_replies


@settings(deadline=None, database=None)
@given(
    keys=st.lists(st.integers(0, 10**5)),
    owner_range=st.integers(1, 10**5),
    mean_gap=st.floats(1, 10**9),
)
def test_sorted_keys_round_trip_through_encoding(keys, owner_range, mean_gap):
    exchange = Exchange(owner_range, mean_gap)
    messages = exchange.messages(7, np.array(sorted(keys), np.int64))
    assert exchange.keys(messages).tolist() == sorted(keys)
    assert messages["owner"].to_pylist() == sorted({key // owner_range for key in keys})


def test_encoded_size_per_key_is_within_one_bit_of_entropy():
    count, mean_gap = 50_000, 1_000
    keys = np.sort(np.random.default_rng(0).integers(0, count * mean_gap, count))
    messages = Exchange(10**7, mean_gap).messages(0, keys)
    payloads = messages["quotients"].to_pylist() + messages["remainders"].to_pylist()
    assert 8 * sum(map(len, payloads)) / count < np.log2(mean_gap * np.e) + 1


def test_each_sender_receives_replies_for_its_own_keys(spark):
    exchange = Exchange(owner_range=10, mean_gap=4)
    sent_keys = {1: [0, 3, 9, 10, 25], 2: [3, 4, 25, 99]}
    messages = pa.concat_tables(
        exchange.messages(sender, np.array(sent_keys[sender])) for sender in sent_keys
    )
    replies = exchange.replies(
        spark.createDataFrame(messages), lambda keys: keys % 2 == 1
    )
    for sender, keys in sent_keys.items():
        sender_replies = replies.filter(f"sender = {sender}").toArrow().sort_by("owner")
        assert unpack_replies(sender_replies).tolist() == [key % 2 == 1 for key in keys]


@settings(deadline=None, database=None)
@given(
    senders=st.integers(1, 10**8),
    owners=st.integers(1, 10**8),
    fan_out=st.integers(2, 10**5),
)
def test_relay_levels_respect_fan_out_and_have_nested_ranges(senders, owners, fan_out):
    key_range = owners * 2**22
    level = Exchange(2**22, 12 * senders).relayed(senders, key_range, fan_out)
    while level.onward:
        assert key_range <= fan_out * level.owner_range
        assert level.owner_range % level.onward.owner_range == 0
        key_range, level = level.owner_range, level.onward
    assert level.owner_range == 2**22
    assert key_range <= fan_out * 2**22


def test_relays_reduce_message_overhead_with_a_million_senders():
    senders, keys_per_sender, gap = 10**6, 30_000, 256
    key_count = senders * keys_per_sender * gap
    keys = np.sort(np.random.default_rng(0).integers(0, key_count, keys_per_sender))
    direct = Exchange(keys_per_sender * gap, senders * gap)
    relayed = direct.relayed(senders, key_count, fan_out=2048)
    assert direct.messages(0, keys).nbytes > 30 * keys_per_sender
    assert relayed.messages(0, keys).nbytes < 5 * keys_per_sender


@pytest.mark.parametrize("fan_out", [3, 6])
def test_relays_preserve_results_and_reduce_hot_key_skew(spark, fan_out):
    rng, hot_key = np.random.default_rng(1), 77
    sent_keys = [
        np.sort(np.append(rng.integers(0, 2_700, 20), hot_key)) for _ in range(60)
    ]
    exchange = Exchange(100, 135).relayed(len(sent_keys), 2_700, fan_out)

    def is_frequent(keys: np.ndarray) -> np.ndarray:
        assert (keys == hot_key).sum() <= 30
        return np.bincount(keys)[keys] >= 3

    messages = pa.concat_tables(
        exchange.messages(*batch) for batch in enumerate(sent_keys)
    )
    replies = exchange.replies(spark.createDataFrame(messages), is_frequent, enough=3)
    sorted_replies = replies.toArrow().sort_by(
        [("sender", "ascending"), ("owner", "ascending")]
    )
    keys = np.concatenate(sent_keys)
    assert (
        unpack_replies(sorted_replies).tolist()
        == (np.bincount(keys)[keys] >= 3).tolist()
    )
