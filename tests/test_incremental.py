"""Incremental behaviour: stream runs, restarts and replays; high-water-mark upserts; harvest reruns."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

T0 = dt.datetime(2024, 1, 1)


def _item(spark, doi, version_day, landed_day, title="t"):
    return (doi, None, [title], None, None, None, None, None, None, None, None, None, None, None,
            (None, T0 + dt.timedelta(days=version_day), None), None, None, None, None, None, None, None, None,
            T0 + dt.timedelta(days=landed_day))


ORG_DDL = (
    "id string, names array<struct<value:string,types:array<string>>>, "
    "admin struct<created:struct<date:date>,last_modified:struct<date:date>>, "
    "locations array<struct<geonames_id:bigint,geonames_details:struct<country_code:string,country_name:string,name:string,lat:double,lng:double>>>, "
    "types array<string>, established int, relationships array<struct<id:string,type:string,label:string>>, "
    "links array<struct<type:string,value:string>>, external_ids array<struct<type:string,all:array<string>,preferred:string>>"
)


def _org(oid, name, day):
    d = dt.date(2024, 1, day)
    return (oid, [(name, ["label"])], ((d,), (d,)), [], [], None, [], [], [])


def test_stored_rows_are_computed_once(spark):
    from litlake.sources.storage import stored

    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = stored(spark.range(100).mapInArrow(count, "id bigint"))
    assert rows.count() == rows.distinct().count() == computed.value == 100
