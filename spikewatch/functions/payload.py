"""Read message bodies that hold a post as JSON or as a Python literal, without running them.

The feed's producer writes the text form of a Python dict: single quotes, ``True``,
``False``, ``None`` and backslash escapes such as ``\\xa0``. Spark's JSON reader accepts
single quotes but not the rest, and rewriting the words would corrupt captions that
contain them. So each body is read by Python's JSON parser, and failing that by the
literal-only parser of the ``ast`` module, which builds values but never calls or
evaluates anything. The result is re-serialised as JSON for ``from_json``.

The parser gets few rows at a time: bodies may be long, and an Arrow batch of thousands of them,
with their JSON text beside it, would take memory in every Python worker.
"""

from __future__ import annotations

import ast
import json
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDFs, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NORMALIZED = T.StructType(
    [
        T.StructField("accepted", T.BooleanType()),
        T.StructField("json", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def _to_json(obj: dict) -> str:
    text = json.dumps(obj, ensure_ascii=False, allow_nan=False)
    try:
        text.encode("utf-8")
    except UnicodeEncodeError:
        # Lone surrogates cannot travel as UTF-8; escaped they stay valid JSON.
        text = json.dumps(obj, ensure_ascii=True, allow_nan=False)
    return text


def normalize_body(body: bytes | None) -> tuple[bool, str | None, str | None]:
    """Return ``(accepted, json_text, error)`` for one message body."""
    if body is None:
        return False, None, "null body"
    if len(body) == 0:
        return False, None, "empty body"
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError as exc:
        return False, None, f"invalid UTF-8: {exc.reason} at byte {exc.start}"
    if not text.strip():
        return False, None, "blank body"
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError):
        try:
            obj = ast.literal_eval(text.strip())
        except (ValueError, TypeError, SyntaxError, MemoryError, RecursionError) as exc:
            reason = type(exc).__name__
            detail = str(exc).splitlines()[0][:200] if str(exc) else ""
            return False, None, f"not a JSON object or Python literal ({reason}: {detail})"
    if not isinstance(obj, dict):
        return False, None, f"top-level value is a {type(obj).__name__}, not an object"
    try:
        return True, _to_json(obj), None
    except (TypeError, ValueError, RecursionError) as exc:
        return False, None, f"value cannot be written as JSON ({type(exc).__name__}: {exc})"[:300]


def normalize_payload(body: Column | str) -> Column:
    """Column of ``struct<accepted boolean, json string, error string>`` from a binary body."""
    # Declared non-deterministic only so that the optimizer evaluates it exactly once per
    # row: a deterministic UDF may be copied into pushed-down filters and run twice.
    once = F.udf(normalize_body, NORMALIZED, useArrow=False).asNondeterministic()
    return once(F.col(body) if isinstance(body, str) else body)


def is_json_object(text: Column) -> Column:
    """Whether text is one JSON object and nothing else; false for null.

    Repeated keys are allowed, and size does not matter. Reading the text as the only element
    of an array finds what follows a complete object.
    """
    bare = F.btrim(text, F.lit(" \t\r\n"))
    alone = F.json_array_length(F.concat(F.lit("["), bare, F.lit("]"))) == 1
    return F.coalesce(bare.startswith("{") & bare.endswith("}") & alone, F.lit(False))
