import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    generate_edge_case_documents,
    texts_by_id,
    with_conflicting_columns,
)
from tests.support import create_df, read_snapshot_rows
from trackfeed.storage import materialize


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(
        with_conflicting_columns(
            create_df(spark, generate_edge_case_documents(), DOCUMENT_SCHEMA)
        )
    )


@pytest.fixture(scope="session")
def odd_texts():
    return texts_by_id(generate_edge_case_documents())


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_df(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return texts_by_id(
        (row["doc_id"], row["text"])
        for row in read_snapshot_rows(sample_dir, "documents")
    )
