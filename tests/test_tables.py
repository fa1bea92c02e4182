import os
import tempfile

import pytest

from kpiloom.sources.tables import SCHEMAS, SchemaMismatch, validate_schema


def test_stored_tables_match_their_declared_schemas(spark, sf001):
    for name in SCHEMAS:
        validate_schema(spark, sf001, name)


def test_changed_export_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="schema-")
    # a made-up deals export whose points column arrives as text and whose hands column is gone
    spark.createDataFrame([(1, "12.50")], "deal_id long, points string").write.parquet(
        os.path.join(folder, "deals.parquet"))
    with pytest.raises(SchemaMismatch) as err:
        validate_schema(spark, folder, "deals")
    assert "points: stored as string" in str(err.value) and "hands: missing" in str(err.value)
