"""Small corpus fixtures for the text operators. All text is synthetic."""

from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.llm.corpus import EDGE_CASE_DOCUMENTS

# Column names that the operators use themselves, so input columns could collide with them.
CONFLICTING_COLUMN_NAMES = (
    "cell content copies copy fingerprint keep_id kept key label lines part place range rank root"
    " row run score size spans start stratum target weight"
).split()


@pytest.fixture
def table(frame) -> Callable[..., DataFrame]:
    """Create a DataFrame from tuples, with columns ``doc_id`` and ``text`` by default."""

    def create_df(
        rows: Sequence, schema: str = "doc_id long, text string"
    ) -> DataFrame:
        return frame(list(rows), StructType.fromDDL(schema))

    return create_df


@pytest.fixture
def with_clashes() -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture
def odd_docs(table, with_clashes) -> DataFrame:
    return with_clashes(
        table(EDGE_CASE_DOCUMENTS, "doc_id long, text string, source string")
    )
