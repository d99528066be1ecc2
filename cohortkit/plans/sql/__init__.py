"""DuckDB SQL stating what some jobs return, used to test them on small tables.

Each file is named after the job it describes and reads tables registered as
views under their own names.  ``{other_job}`` in a file stands for the SQL of
that job.
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` with the jobs it names filled in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda job: load(job[1]), text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
