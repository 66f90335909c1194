"""Fixtures over the made-up documents of ``llm_texts``."""

from __future__ import annotations

import os

import pytest
from llm_texts import frame, made_up_texts
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts) -> DataFrame:
    return frame(spark, texts).cache()


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
