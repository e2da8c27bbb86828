"""Streaming jobs: results do not depend on micro-batch sizes, stops or replays."""

import os

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from compare import assert_same_rows, duck_rows

from tessera.plans.sql import expected_sql
from tessera.streaming import catalog as catalog_stream

SQL = expected_sql()


def _split(table, folder, parts, start=0):
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{start + i:03d}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), name)
        os.utime(name, (1_700_000_000 + start + i, 1_700_000_000 + start + i))
        names.append(name)
    return names


def _ratings_parts(data_root, scratch, parts=6):
    table = pq.read_table(os.path.join(data_root, "sf0.01", "film_ratings.parquet"))
    table = table.take(pc.sort_indices(table, [("received_at", "ascending")]))
    staged = os.path.join(scratch, "staged")
    return _split(table, staged, parts)


def _feed(names, source, upto):
    os.makedirs(source, exist_ok=True)
    for name in names[:upto]:
        target = os.path.join(source, os.path.basename(name))
        if not os.path.exists(target):
            os.link(name, target)


def test_catalog_upsert_any_order_and_replay(spark, data_root, scratch):
    table = pq.read_table(os.path.join(data_root, "odd", "film_catalog.parquet"))
    table = table.take(pc.sort_indices(table, [("updated_at", "descending")]))
    names = _split(table, os.path.join(scratch, "staged"), 4)
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    _feed(names, source, 2)
    catalog_stream.update_catalog(spark, source, out, max_files_per_trigger=1)
    _feed(names, source, 4)
    os.link(names[0], os.path.join(source, "part-900.parquet"))
    catalog_stream.update_catalog(spark, source, out, max_files_per_trigger=1)
    _, expected = duck_rows(SQL["catalog_latest_listing"], os.path.join(data_root, "odd"))
    assert_same_rows([tuple(r) for r in catalog_stream.read_current_catalog(spark, out).collect()], expected)
