"""Feed decoding, relaying and parsing of feed lines."""

from __future__ import annotations

import json

from pagepulse.sources import feed


def lines_frame(spark, lines):
    return spark.createDataFrame([(i, 1, None, line) for i, line in enumerate(lines)], "line_id bigint, connection_id bigint, received_at timestamp, line string")


def test_decode_keeps_only_data_lines_with_one_json_text(spark):
    lines = [
        ":ok",
        "retry: 5000",
        "event: message",
        "id: [{}]",
        "",
        'data: {"a": 1}',
        "data:{}",
        "Data: {}",
        "data: {bad",
        'data: {"a": 1} trailing',
        'data: {"a": NaN}',
        "data:  [1, 2] ",
        "data: 12",
        'data: "text"',
        'data: {"t": "\\u00e9t\\u00e9"}',
    ]
    got = {r.line_id: r.payload for r in feed.decode_feed(lines_frame(spark, lines)).collect()}
    assert got == {
        5: '{"a": 1}',
        10: '{"a": NaN}',
        11: " [1, 2] ",
        12: "12",
        13: '"text"',
        14: '{"t": "\\u00e9t\\u00e9"}',
    }


def test_relay_sends_one_message_per_payload(spark):
    lines = ['data: {"b": [1, 2]}', ":ok", 'data: {"b": [1, 2]}']
    msgs = feed.payload_messages(feed.decode_feed(lines_frame(spark, lines))).collect()
    assert len(msgs) == 2
    assert all(m.msg_key is None and json.loads(bytes(m.msg_value)) == {"b": [1, 2]} for m in msgs)


def test_decode_equals_a_standard_json_reader_on_mutated_feed_lines(spark, data_dir):
    """Real feed lines plus mutated copies, decoded by Spark and by Python's JSON reader."""
    import random

    from pagepulse.sources.tables import read_table

    lines = [r.line for r in read_table(spark, f"{data_dir}/sf0.001", "feed_lines").collect()]
    rng = random.Random(7)
    mutated = []
    for line in lines:
        mutated.append(line)
        if line.startswith("data: "):
            mutated.append(line + " x")  # trailing text
            mutated.append(line[: rng.randrange(6, len(line))])  # truncated
            mutated.append("data:" + line[6:])  # no space
            mutated.append(line[:6] + "  " + line[6:] + " \t")  # surrounding white space
    mutated += ["data: NaN", "data: -Infinity", "data: [1, NaN]", "data: nan", "data: {} {}"]

    def standard(payload):
        try:
            json.loads(payload)
            return True
        except ValueError:
            return False

    want = {i: line[6:] for i, line in enumerate(mutated) if line.startswith("data: ") and standard(line[6:])}
    got = {r.line_id: r.payload for r in feed.decode_feed(lines_frame(spark, mutated)).collect()}
    assert got == want
