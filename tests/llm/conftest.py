from __future__ import annotations

from pathlib import Path

import pytest

from tests.llm.corpus import corpus_rows, write_corpus


@pytest.fixture(params=["ordinary", "odd", "empty"])
def rows(request: pytest.FixtureRequest) -> list[tuple]:
    return corpus_rows(request.param)


@pytest.fixture
def corpus_dir(rows: list[tuple], tmp_path: Path) -> str:
    return write_corpus(tmp_path, documents=rows)
