"""Landing straight from a database: an embedded Derby database, living only
inside the test's own JVM, stands in for the operational source."""

from __future__ import annotations

from support import spark_rows

from telco_warehouse import jobs, schemas
from telco_warehouse.sources import SourceSet, read_database_tables
from telco_warehouse.warehouse import Warehouse

PROPS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", "pushDownPredicate": "false"}


def test_database_tables_land_like_the_snapshot(spark, sf0001, tmp_path):
    url = f"jdbc:derby:{tmp_path}/source;create=true"
    src = SourceSet(spark, sf0001)
    for name in schemas.SOURCES:
        src.table(name).write.jdbc(url, name, mode="overwrite", properties=PROPS)
    frames = read_database_tables(spark, url, PROPS, num_partitions=4)
    assert frames["complaint"].rdd.getNumPartitions() == 4
    sizes = frames["address"].rdd.glom().map(len).collect()
    assert len(sizes) == 4 and max(sizes) < 2 * min(sizes)
    for name in schemas.SOURCES:
        assert frames[name].schema == schemas.SOURCES[name].schema
        assert spark_rows(frames[name]) == spark_rows(src.table(name))
    from_db = Warehouse.fresh(spark, "from_db")
    # Derby keeps Spark's strings as CLOB, which compares only after a cast.
    key = 'CAST("add_id" AS VARCHAR(10))'
    ranges = [f"{key} < 'AD00500000'", f"{key} >= 'AD00500000'"]
    report = spark_rows(jobs.load_from_database(from_db, url, PROPS, num_partitions=4, predicates={"address": ranges}))
    from_files = Warehouse.fresh(spark, "from_files")
    expected = spark_rows(jobs.load_tables(from_files, jobs.source_frames(spark, sf0001), schemas.LOOKUPS + schemas.HISTORY))
    assert report == expected
    assert spark_rows(from_db.read("subscriber")) == spark_rows(from_files.read("subscriber"))
