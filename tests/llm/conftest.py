"""Production tokenizer and Spark settings fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forgepulse.llm.queries import tokenizer_file
from forgepulse.session import temporary_settings


@pytest.fixture(scope="session")
def vocabulary() -> str:
    """Return the path of the tokenizer file."""
    return tokenizer_file()


@pytest.fixture(scope="session")
def library_ids(vocabulary: str):
    """Return a function that encodes nullable text as token ids using the tokenizers library."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def no_coalescing(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing, so that small inputs span multiple tasks too."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
