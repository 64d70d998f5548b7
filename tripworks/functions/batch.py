"""Small per-batch Python helpers that run inside Spark tasks.

This module is shipped to the Python workers by value (it is registered with PySpark's
pickler), so tasks need no installed copy of the package. Keep it free of imports from the
rest of the package.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle


def parse_deep(text: str) -> object:
    """``json.loads`` for values of any depth: the C parser's recursion is left for the usual ones."""
    try:
        return json.loads(text)
    except RecursionError:
        pass
    decoder, stack, keys, key, at = json.JSONDecoder(), [[]], [], None, 0
    token = re.compile(r'[\s,:]*([{}\[\]]|"(?:[^"\\]|\\.)*+"|[^\s,:{}\[\]"]+)', re.S)
    while found := token.match(text, at):
        at, part = found.end(), found[1]
        if part in "}]":
            value = stack.pop()
            key = keys.pop()
        elif part in "{[":
            stack.append({} if part == "{" else [])
            keys.append(key)
            key = None
            continue
        else:
            value = decoder.decode(part)
        if isinstance(stack[-1], list):
            stack[-1].append(value)
        elif key is None:
            key = value
            continue
        else:
            stack[-1][key] = value
        key = None
    return stack[0][0]


def flatten_plan(line: str | None) -> list[tuple]:
    """Pre-order (node_id, parent_id, depth, node_name, simple_string) of the plan tree in one log line."""
    if line is None:
        return []
    root = parse_deep(line).get("sparkPlanInfo")
    if not isinstance(root, dict):
        return []
    out: list[tuple] = []
    stack = [(root, None, 0)]
    while stack:  # an explicit stack handles trees of any depth
        node, parent, depth = stack.pop()
        node_id = len(out)
        name = node.get("nodeName")
        out.append((node_id, parent, depth, name.rstrip(" ") if isinstance(name, str) else name,
                    node.get("simpleString")))
        for child in reversed(node.get("children") or []):
            if isinstance(child, dict):
                stack.append((child, node_id, depth + 1))
    return out


def flatten_plan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(app_id, execution_id, description, plan_line) rows to one row per plan node."""
    cols = ["app_id", "execution_id", "node_id", "parent_id", "depth", "node_name", "simple_string", "description"]
    for b in batches:
        rows = []
        for app_id, execution_id, description, plan in zip(b["app_id"], b["execution_id"], b["description"],
                                                           b["plan_line"]):
            for node in flatten_plan(plan):
                rows.append((app_id, execution_id, *node, description))
        yield pd.DataFrame(rows, columns=cols).astype(
            {"execution_id": "Int64", "node_id": "Int32", "parent_id": "Int32", "depth": "Int32"})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
