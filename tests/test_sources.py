"""Reading the city's own files, CSV text with line breaks, and replayed stream batches.

The rows are made up for the tests.
"""

from __future__ import annotations

import tempfile

from farelens import schemas
from farelens.sources import tables


def test_city_trips_get_a_stable_key(spark):
    names = {"pu_location_id": "PULocationID", "do_location_id": "DOLocationID", "vendor_id": "VendorID", "ratecode_id": "RatecodeID"}
    columns = [names.get(n, n) for n in schemas.TRIP_RECORDS.names if n not in ("trip_id", "file_month")]

    def row(**values):
        return tuple(values.get(name) for name in columns)

    rows = [row(PULocationID="7", trip_distance="1.5", fare_amount="1,234.5"), row(PULocationID="7", trip_distance="1.5", fare_amount="1,234.5"),
            row(DOLocationID="7", trip_distance="NaN")]
    path = tempfile.mkdtemp(prefix="farelens-city-") + "/trips"
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.parquet(path)
    got = tables.read_city_trips(spark, path).orderBy("pu_location_id").collect()
    assert [r["pu_location_id"] for r in got] == [None, 7, 7] and [r["trip_distance"] for r in got] == [None, 1.5, 1.5]
    assert got[1]["trip_id"] == got[2]["trip_id"] != got[0]["trip_id"] and got[1]["fare_amount"] is None
