"""Fixtures that provide the edge-case study's lines as text files."""

import pytest

from tests.support.awkward_study import CROWDED, PLAIN
from tests.support.rows import group_by
from tests.support.study import parse_objects

# This name appears to contain escape sequences and glob patterns, but must be read literally.
SPECIAL_CHARS_FILE_NAME = "a b%20+é[1]"
FILE_NAMES = {
    PLAIN: SPECIAL_CHARS_FILE_NAME,
    CROWDED: CROWDED,
    "one-sided": "one-sided",
    "junk": "junk",
}


@pytest.fixture(scope="package")
def lines(awkward_study):
    rows = [
        row for row in awkward_study.table("polygon_lines") if row.case_id in FILE_NAMES
    ]
    for row in rows:
        row.case_id = FILE_NAMES[row.case_id]
    return rows


@pytest.fixture(scope="package")
def objects(lines):
    return parse_objects(lines)


@pytest.fixture(scope="package")
def base(lines, tmp_path_factory):
    """Return a directory of ``algo/case_id`` text files, plus an empty file and ``_SUCCESS``."""
    base_dir = tmp_path_factory.mktemp("files") / "base [x]"
    for (algo, case_id), rows in group_by(
        lines, lambda row: (row.algo, row.case_id)
    ).items():
        (base_dir / algo).mkdir(parents=True, exist_ok=True)
        (base_dir / algo / case_id).write_text(
            "".join(row.line + "\n" for row in rows), "utf-8"
        )
    (base_dir / "edge-v2" / "junk").touch()
    (base_dir / "edge-v2" / "_SUCCESS").touch()
    return str(base_dir)
