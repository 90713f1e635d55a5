"""The library and its tests stand on their own."""

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def _imports(path):
    tree = ast.parse(path.read_text(encoding="utf-8"))
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            yield from (a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            yield node.module


def test_library_names_no_data_folder():
    for path in (ROOT / "spikewatch").rglob("*.py"):
        assert "/root/testdata" not in path.read_text(encoding="utf-8"), path
