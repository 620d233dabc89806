"""DataFrame fixtures for synthetic documents."""

import pytest
from pyspark.sql.functions import lit

from loadcube.workspace import stage
from tests.helpers import FREE_STYLE
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
)


@pytest.fixture(scope="module", autouse=True)
def free_style(spark):
    spark.sparkContext.setJobDescription(FREE_STYLE)
    yield
    spark.sparkContext.setJobDescription(None)


@pytest.fixture(scope="session")
def docs(frame):
    """Stage the edge-case documents in three files, adding columns with conflicting names."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    return stage(
        frame(DOCUMENT_SCHEMA, *make_edge_case_documents())
        .withColumns(extra_columns)
        .repartition(3)
    )


@pytest.fixture(scope="session")
def no_docs(docs):
    return stage(docs.limit(0))


@pytest.fixture(scope="session")
def texts(frame):
    """Return a factory that creates a DataFrame of texts with sequential IDs starting at 0."""
    return lambda *values: frame("doc_id long, text string", *enumerate(values))
