import pytest

from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import make_df


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark):
    return make_df(spark, DOCUMENTS_SCHEMA, [])
