"""Reference SQL implementations of the jobs, in the DuckDB dialect.

Each ``NAME.sql`` is stored next to the code it describes. The statements implement the rules row
by row, without regard for scalability, and the tests compare the Spark jobs against them. In a
template, ``${other}`` expands to another statement as a subquery, ``${other setting=value}`` does
the same with a setting overridden, and ``$setting`` expands to a setting's value.
"""

import re
from functools import cache
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from boxledger.schema import CONTRACT_KEY, TERM_KEY, VEHICLE_KEY
from boxledger.scheme import (
    NO_REVOCATION_SENTINEL,
    REPORTING_START,
    REVOCATION_WINDOW_DAYS,
    RUN_DATE,
)

_DEFAULTS = {
    "vehicle": ", ".join(VEHICLE_KEY),
    "contract": ", ".join(CONTRACT_KEY),
    "term": ", ".join(TERM_KEY),
    "day_first": r"^\d\d-\d\d-([1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])$",
    "plain_decimal": r"^[+-]?(0*\d{1,9}(\.\d*)?|\.\d+)$",
    "capitals": f"'{ascii_lowercase}', '{ascii_uppercase}'",
    "run_date": str(RUN_DATE),
    "reporting_start": str(REPORTING_START),
    "no_revocation": str(NO_REVOCATION_SENTINEL),
    "snapshots": "box_snapshots",
    "loaded_by": "infinity",
    "window_days": str(REVOCATION_WINDOW_DAYS),
}
_PLACEHOLDER = re.compile(
    r"\$\{(?P<other>\w+)(?P<changes>[^}]*)\}|\$(?P<setting>[a-z_]+)"
)


@cache
def statement_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def render_statement(name: str, **settings: str) -> str:
    """Render a template as a self-contained SELECT over views named after the input tables."""
    settings = {**_DEFAULTS, **settings}

    def expand_placeholder(match: re.Match) -> str:
        if match["setting"]:
            return settings[match["setting"]]
        overrides = dict(override.split("=") for override in match["changes"].split())
        return f"(\n{render_statement(match['other'], **{**settings, **overrides})})"

    return _PLACEHOLDER.sub(
        expand_placeholder, statement_files()[name].read_text(encoding="utf-8")
    )
