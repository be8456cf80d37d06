"""The table of current observations, load by load."""

import math
from datetime import datetime

from compare import assert_rows_match, duckdb_rows
from gdreg.plans.loads import OBSERVATION, current_rows, merge_daily_loads, merge_loads
from gdreg.plans import reference_sql
from gdreg.sources.tables import read_table


def content(spark, table):
    return sorted(map(repr, current_rows(spark, table).collect()))


def test_loads_merged_one_by_one_equal_all_at_once(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/odd"
    rows = read_table(spark, data_dir, "observations")
    days = ["2026-01-20", "2026-03-03", "2026-03-04", "2026-12-31"]
    for day in days:
        report = merge_loads(spark, rows.where(f"loaded_at < timestamp '{day} 00:00:00'"), f"{scratch_dir}/steps")
    merge_daily_loads(spark, data_dir, f"{scratch_dir}/whole")
    _, expected = duckdb_rows(data_dir, reference_sql("merge_daily_loads"))
    assert_rows_match([tuple(r) for r in report.collect()], expected, 1)
    assert content(spark, f"{scratch_dir}/steps") == content(spark, f"{scratch_dir}/whole")


def test_repeated_and_growing_loads(spark, scratch_dir):
    """Made-up deliveries with values that are equal though they look different."""
    at = lambda day, hour: datetime(2026, 1, day, hour)
    first = [
        (1, "u", [0.0, math.nan, 1.0], None, None, at(1, 1)),
        (2, "u", None, 2.0, at(1, 0), at(1, 1)),
        (3, "u", [1.0], 3.0, at(1, 0), at(1, 1)),
    ]
    second = [
        (1, "u", [-0.0, math.nan, 1.0], None, None, at(2, 1)),
        (2, "u", [], 2.0, at(1, 0), at(2, 1)),
        (4, "u", None, None, None, at(2, 1)),
        (4, "v", None, None, None, at(2, 2)),
    ]
    late = [(3, "u", [1.0], 4.0, at(1, 0), at(2, 20)), (2, "u", None, 2.0, at(1, 0), at(2, 21))]
    table = f"{scratch_dir}/made-up"

    def merged(rows):
        report = merge_loads(spark, spark.createDataFrame(rows, OBSERVATION), table).orderBy("load_day").collect()
        return [tuple(r)[1:] for r in report]

    assert merged([]) == [] and content(spark, table) == []
    assert merged(first) == [(3, 0, 0, 3)]
    assert merged(first + second) == [(3, 0, 0, 3), (1, 1, 1, 4)]
    before = content(spark, table)
    assert merged(second) == [(3, 0, 0, 3), (1, 1, 1, 4)] and content(spark, table) == before
    # More rows of the newest load: 2 is as it was before that load, 3 has changed.
    assert merged(second + late) == [(3, 0, 0, 3), (1, 1, 2, 4)]
    assert {r.obs_id: r.label for r in current_rows(spark, table).collect()} == {1: None, 2: 2.0, 3: 4.0, 4: None}


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, scratch_dir):
    table = f"{scratch_dir}/stopped"
    rows = spark.createDataFrame([(1, "u", [1.0], 1.0, None, datetime(2026, 1, 1))], OBSERVATION)
    merge_loads(spark, rows, table)
    # Rows that a merge wrote before it was stopped, without a note.
    rows.write.parquet(f"{table}/rows-000002-00000000")
    assert merge_loads(spark, rows, table).first().n_current == 1 and current_rows(spark, table).count() == 1
