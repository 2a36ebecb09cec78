"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``<report>.sql`` file reads views named ``shift_log``, ``booking_log``,
``cancel_log`` and ``shift_extract`` and is written independently of the
Spark code, so a mistake in one does not hide in the other.  Tests run both
and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name to its reference SQL text."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
