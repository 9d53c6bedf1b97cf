from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)
from tests.support import frame


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_documents) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample_documents}


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS).repartition(3)
    )


@pytest.fixture
def no_docs(spark):
    return frame(spark, DOCUMENT_SCHEMA, [])
