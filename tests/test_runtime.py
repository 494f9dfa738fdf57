from __future__ import annotations

from datetime import datetime

import pytest

from sojourn.runtime import create_local_dataframe

IN_DAYLIGHT_SAVING_GAP = datetime(2023, 3, 12, 2, 30)


@pytest.mark.parametrize(
    "rows",
    [[], [(IN_DAYLIGHT_SAVING_GAP, [1.5, None]), (None, None)]],
    ids=["empty", "filled"],
)
def test_local_dataframe_preserves_schema_and_wall_clock_times(spark, rows):
    df = create_local_dataframe(
        spark, rows, "moment TIMESTAMP_NTZ, weights ARRAY<DOUBLE>"
    )
    assert df.dtypes == [("moment", "timestamp_ntz"), ("weights", "array<double>")]
    assert [tuple(row.values()) for row in df.toArrow().to_pylist()] == rows
