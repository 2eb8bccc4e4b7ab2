"""The check for one JSON text, on made-up documents of extreme sizes."""

from __future__ import annotations

import json
import random

import pytest

from pagepulse.functions.json_text import _is_deep_json, _is_json_text


@pytest.mark.parametrize(
    ("text", "valid"),
    [
        ("[" * 50_000 + "]" * 50_000, True),
        ("[" * 50_000 + "]" * 49_999, False),
        ('{"a":' * 50_000 + "1" + "}" * 50_000, True),
        ("9" * 5000, True),
        ("NaN", True),
        ("{} x", False),
        (None, False),
    ],
)
def test_size_does_not_matter(text, valid):
    assert _is_json_text(text) == valid


def test_deep_check_equals_the_standard_reader():
    pick = random.Random(8)
    parts = ["[", "]", "{", "}", ",", ":", '"a"', '"\\u00e9"', "1", "-0.5e3", "01", "true", " ", "NaN", '"\\x"', "-"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 7))) for _ in range(40_000)]
    texts += ['{"a":[1,{"b":null}],"c":{}}', "[1,]", '{"a":1,}', "[]", "{}", "[[],{}]"]
    for text in texts:
        try:
            json.loads(text)
            valid = True
        except ValueError:
            valid = False
        assert _is_deep_json(text) == valid, text
