"""Populate a data folder with random test data, including synthetic faults and corrupt documents.

Values have low cardinality so that ties, threshold cases and key collisions occur often.
"""

from random import Random

from gaugeline.topics import TOPICS, Topic
from tests.folders import (
    FEED,
    OTHER_FEED,
    PUBLISHER,
    STRANGER,
    SUCCESSOR,
    DataFolder,
    bucket,
    calldata,
    document_text,
    posting,
)

# Consecutive buckets around three day boundaries (one also a week boundary), plus two buckets
# that are not aligned to five-minute intervals.
_STARTS = [bucket(288 * day + step) for day in (-1, 0, 3) for step in range(-4, 5)]
_STARTS += [bucket(1) + 7, bucket(2) + 7]

_VALUES = {
    "indexer_wallet": ["0xa", "0xA", "0xb", "0xc", "0xd", "0xé", "", None],
    "indexer_url": ["https://one.example/", "https://zwölf.example/", None],
    "subgraph_deployment_ipfs_hash": [
        "QmOne",
        "QmOne",
        "QmOne",
        "Qmone",
        "QmTwo",
        None,
    ],
    "chain": ["slowchain", "slowchain", "SlowChain", "fastchain", "unlisted", "", None],
    "gateway_id": ["0xg", "0xG", "0xh", None],
    "query_count": [0, 1, 49, 50, 100, 100, 100, 100, 120, 4000, None],
    "num_indexer_200_responses": [0, 44, 45, 90, 100, 100, 100, 130, None, None],
    "proportion_indexer_200_responses": [0, 0.5, 0.75, 1, None],
    "avg_indexer_blocks_behind": [0, 1, 26, 31, 2.5, 3e7, None],
    "most_recent_query_ts": [1741651200000, 1741651200000.5, 1741651200001.5, None],
}
_MEASURES = [0, 0.25, 1, 8, 8, 150.5, 2**-20, None]

_INVALID_DOCUMENTS = [
    "",
    "{}",
    "[1]",
    "[null]",
    '[{"chain": 7}]',
    '[{"query_count": "7"}]',
    "[{}] x",
]


def _elements(rng: Random, topic: Topic, start: int) -> list[dict]:
    def generate_element() -> dict:
        fields = {
            name: rng.choice(_VALUES.get(name, _MEASURES)) for name in topic.fields
        }
        fields["start_epoch"] = rng.choice(
            [start] * 30 + [start - 300, 0, start * 1000, None]
        )
        fields["end_epoch"] = rng.choice([start + 300] * 10 + [start + 299, None])
        return fields

    elements = [generate_element() for _ in range(rng.choice([0, 5, 14, 14, 20]))]
    return elements + elements[:2]


def _call_columns(rng: Random, start: int) -> dict:
    posted_at = start + 300 + rng.choice([0, 0, 10, 10, 700, 90_000, -20])
    return {
        "address": rng.choice([FEED, FEED, OTHER_FEED]),
        "tx_from": rng.choice(
            [PUBLISHER] * 4 + [PUBLISHER.upper(), SUCCESSOR, STRANGER]
        ),
        "block_timestamp": posted_at,
        "block_number": posted_at // 5,
    }


def _message(rng: Random, cid: str, start: int, topic: Topic):
    base_posting = posting(cid, start, topic)
    edge_cases = [
        [base_posting, base_posting],
        [7, None, {**base_posting, "topic": "other"}, base_posting],
        {**base_posting, "timestamp": str(start + 300)},
        {**base_posting, "timestamp": None},
        [base_posting, {**base_posting, "hash": None}],
    ]
    return rng.choice([base_posting] * 12 + edge_cases)


def _fetch(folder: DataFolder, rng: Random, cid: str, text: str, topic: Topic) -> None:
    outcomes = [text] * 5 + [None, text[:-3], text + " "]
    for content in rng.choices(outcomes, k=rng.randrange(4)):
        folder.fetch(
            cid, content, topic, rng.choice([".json"] * 4 + [".json.gz", ".tmp"])
        )
    convert_case = rng.choice([str.lower, str.upper])
    for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
        entry = folder.declare(cid, text)
        entry["sha256"] = convert_case(entry["sha256"])


def _store(folder: DataFolder, rng: Random, cid: str, start: int, topic: Topic) -> None:
    columns = _call_columns(rng, start)
    elements = _elements(rng, topic, start)
    competing_senders = [[STRANGER, PUBLISHER], [PUBLISHER, STRANGER]]
    senders = rng.choice([[columns["tx_from"]]] * 8 + competing_senders)
    message = _message(rng, cid, start, topic)
    calls = [
        folder.call(message, **columns | {"tx_from": sender}) for sender in senders
    ]
    verified = rng.choice(["true"] * 8 + ["false", None])
    if verified:
        folder.store(calls[0], cid, start, elements, topic, verified)
    if verified != "true" or rng.random() < 0.1:
        _fetch(folder, rng, cid, document_text(start, elements), topic)
        for call in calls if rng.random() < 0.4 else ():
            folder.land_call(calldata(message), **call)


def _land(folder: DataFolder, rng: Random, cid: str, start: int, topic: Topic) -> None:
    valid_text = document_text(start, _elements(rng, topic, start))
    _fetch(folder, rng, cid, rng.choice([valid_text] * 25 + _INVALID_DOCUMENTS), topic)
    for _ in range(rng.choice([0, 1, 1, 1, 2, 6])):
        call_input = calldata(_message(rng, cid, start, topic))
        edge_case_inputs = [
            call_input.upper(),
            call_input[:150],
            call_input + "zz",
            "0x",
            "0x12345678",
        ]
        ignored_call_overrides = [
            {"address": None},
            {"call_depth": 1},
            {"block_number": 4},
        ]
        call = folder.land_call(
            rng.choice([call_input] * 25 + edge_case_inputs),
            **_call_columns(rng, start)
            | rng.choice([{}] * 20 + ignored_call_overrides),
        )
        folder.rows["landed_transactions"] += [call] * rng.choice([0, 0, 0, 2])


def fill_with_noise(folder: DataFolder, seed: int) -> None:
    """Generate stored and landed documents for a few dozen buckets, roughly in time order.

    A bucket may get several documents per topic.
    """
    rng = Random(seed)
    bucket_topics = [
        (start, topic) for start in _STARTS for topic in TOPICS for _ in range(3)
    ]
    bucket_topics.sort(key=lambda pair: pair[0] + rng.choice([0] * 20 + [400_000]))
    for i, (start, topic) in enumerate(bucket_topics):
        if rng.random() < 0.75:
            _store(folder, rng, f"QmStored{i}", start, topic)
        if rng.random() < 0.5:
            _land(folder, rng, f"QmLanded{i}", start, topic)
