"""Read view definitions from a user-replaceable SQL file."""

from __future__ import annotations

import logging
import re
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from tablegate.core import files

log = logging.getLogger(__name__)

# A path on any file system the session can access, or a package resource.
ViewFile = str | Traversable

# String literals and quoted identifiers in Spark SQL (where a backslash escapes a quote) and standard SQL.
SPARK_QUOTES = (
    r"""(?<!\w)[rR](?:'[^']*'|"[^"]*")|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
)
STANDARD_QUOTES = r"""'[^']*'|"[^"]*"|\$\$.*?\$\$"""


def read_views(spark: SparkSession, path: ViewFile) -> str:
    """Read a view file's SQL. Warn and return an empty string if the file is missing or has no statements."""
    if isinstance(path, str) and not files.exists(spark, path):
        log.warning("There is no view file at %s; the views stay as they are.", path)
        return ""
    script = (
        files.read_text(spark, path)
        if isinstance(path, str)
        else path.read_text(encoding="utf-8")
    )
    if not split_statements(script):
        log.warning("%s defines no view; the views stay as they are.", path)
        return ""
    return script


def split_statements(script: str, quote_pattern: str = SPARK_QUOTES) -> list[str]:
    """Split a script on semicolons outside quotes and comments, stripping comments around each statement."""
    token_pattern = re.compile(rf"--[^\n]*|/\*|{quote_pattern}|\S", re.DOTALL)
    statements, start, end, position = [], None, 0, 0
    while token := token_pattern.search(script, position):
        position = token.end()
        if token[0] == "/*":
            position = _find_comment_end(script, position)
        elif token[0] == ";":
            statements += [] if start is None else [script[start:end]]
            start = None
        elif not token[0].startswith("--"):
            start = token.start() if start is None else start
            end = position
    return statements if start is None else [*statements, script[start:end]]


def _find_comment_end(script: str, position: int) -> int:
    depth = 1
    for delimiter in re.compile(r"/\*|\*/").finditer(script, position):
        depth += 1 if delimiter[0] == "/*" else -1
        if depth == 0:
            return delimiter.end()
    raise ValueError("A comment in the view definitions is never closed.")
