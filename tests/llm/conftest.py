from __future__ import annotations

import pytest
from pyspark.sql.functions import create_map, lit

from skerry.llm.bpe import Tokenizer
from skerry.plans.frames import create_local_df
from tests.llm.samples import CLASHING_COLUMNS


@pytest.fixture
def table(spark, scratch):
    """Return a factory that builds a DataFrame from rows and a schema, coalesced to two partitions."""
    return lambda rows, schema: create_local_df(spark, rows, schema).coalesce(2)


@pytest.fixture
def corpus(table):
    """Return a factory that builds a ``(doc_id, text)`` DataFrame from texts, with ids starting at 0."""
    return lambda texts: table(list(enumerate(texts)), "doc_id bigint, text string")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture
def check_columns():
    """Assert that an operator preserves extra columns, overwrites an existing ``output_col`` and handles empty input."""

    def check(operator, df, output_col):
        extra_columns = {
            name: create_map(lit("kept"), lit(name)) for name in CLASHING_COLUMNS
        }
        result = operator(
            df.withColumns({**extra_columns, output_col.upper(): lit("stale")})
        ).toArrow()
        assert result.num_rows == df.count()
        assert [name for name in result.column_names if name.lower() == output_col] == [
            output_col
        ]
        assert "stale" not in result[output_col].to_pylist()
        for name in CLASHING_COLUMNS:
            assert result[name].to_pylist() == [[("kept", name)]] * result.num_rows
        assert operator(df.limit(0)).collect() == []

    return check
