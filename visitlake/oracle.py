"""Reference SQL kept beside the plans, for checking a job against an
independent statement of its result.

Each ``<job>.sql`` file in ``visitlake/plans`` states, in DuckDB SQL over the
source tables registered as views under their own names, what the job of the
same name returns for the standard monitoring run.
"""

from __future__ import annotations

import os

PLANS_DIR = os.path.join(os.path.dirname(__file__), "plans")


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(PLANS_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(PLANS_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
