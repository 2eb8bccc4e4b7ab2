"""The one Python check of the library: is a text one JSON value?

RFC 8259 text of any value type, surrounding white space allowed, NaN and
Infinity accepted, trailing text rejected: the rules of a standard JSON
reader. No built-in Spark expression has exactly these rules
(``get_json_object`` and ``try_parse_json`` accept trailing text and reject
NaN), so the check runs as a pandas UDF on Arrow batches. Callers apply it
only to rows that passed a cheap JVM-side prefix test.

The module is shipped to Python workers by value, so executors do not need
the package installed.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(
    r'''[ \t\n\r]*([\[\]{},]|"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*"'''
    r"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null|NaN|-?Infinity)"
)
COLON = re.compile(r"[ \t\n\r]*:")


def _is_json_text(text: str | None) -> bool:
    if text is None:
        return False
    try:
        json.loads(text, parse_int=str)  # numbers of any length
    except RecursionError:
        return _is_deep_json(text)
    except ValueError:
        return False
    return True


def _is_deep_json(text: str) -> bool:
    """The same check for documents nested too deeply for the standard reader."""
    open_ones: list[str] = []
    # What may come next: a value, a key, or what follows a value. A container may also end at once.
    wanted, may_end, at = "value", False, 0
    while match := TOKEN.match(text, at):
        at, token = match.end(), match[1]
        if token in ("]", "}"):
            if not open_ones or open_ones.pop() != token or not (may_end or wanted == "more"):
                return False
            wanted, may_end = "more", False
        elif wanted == "more":
            if token != "," or not open_ones:
                return False
            wanted = "key" if open_ones[-1] == "}" else "value"
        elif wanted == "key":
            colon = COLON.match(text, at)
            if token[0] != '"' or not colon:
                return False
            at, wanted, may_end = colon.end(), "value", False
        elif token in ("[", "{"):
            open_ones.append("]" if token == "[" else "}")
            wanted, may_end = "value" if token == "[" else "key", True
        elif token == ",":
            return False
        else:
            wanted, may_end = "more", False
    return wanted == "more" and not open_ones and not text[at:].strip(" \t\n\r")


@F.pandas_udf(T.BooleanType())
def is_json_text(texts: pd.Series) -> pd.Series:
    """True where the text is one JSON value."""
    return texts.map(_is_json_text).astype(bool)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
