"""Tests for warehouse compaction, repair, indexing and catalog publishing."""

from pathlib import Path

import pytest

from scorebook import schemas
from scorebook.cricket import catalog
from scorebook.cricket.loading import load_documents
from scorebook.plans.warehouse import queries
from scorebook.sources import store
from scorebook.sources.tables import read_table
from tests.support.compare import read_table_rows
from tests.test_warehouse import balls, documents


def test_published_column_profiles_match_source_in_another_session(
    spark, data_dir, tmp_path
):
    def profile_columns(table_name):
        rows = read_table_rows(data_dir, table_name)
        for position, column in enumerate(schemas.WAREHOUSE[table_name], 1):
            values = sorted(
                row[column.name] for row in rows if row[column.name] is not None
            )
            min_max = [str(values[index]) if values else None for index in (0, -1)]
            column_metadata = (
                catalog.PUBLISHED_NAMES[table_name],
                column.name,
                position,
                column.dataType.simpleString(),
            )
            yield *column_metadata, len(rows), len(rows) - len(values), *min_max

    published_df = queries.warehouse_catalog_publish(
        spark, data_dir, f"{tmp_path}/it's here", tmp_path.name
    )
    assert sorted(published_df.collect()) == sorted(
        row for name in schemas.WAREHOUSE for row in profile_columns(name)
    )
