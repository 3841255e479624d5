from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallybeam.refresh import warehouse_refresh
from tallybeam.sources.tables import SourceError


def test_refresh_writes_nothing_on_source_schema_mismatch(spark, sources, settings):
    source_dir = sources()
    pq.write_table(
        pa.table({"band_id": [1]}), Path(source_dir, "cost_rate_bands.parquet")
    )
    with pytest.raises(SourceError, match="cost_rate_bands.rate is missing"):
        warehouse_refresh(spark, source_dir, settings)
    assert not Path(settings.output_dir).exists()
