"""Source ingest: typed clean tables, quarantined rows and the per-table counts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from skillgrid.plans.ingest import REQUIRED_COLUMNS, ingest_sources


def test_counts_and_outputs(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "ingest")
    got = {r.source_table: (r.rows_read, r.rows_valid, r.rows_quarantined)
           for r in ingest_sources(spark, sf0001, out).collect()}
    for name, required in REQUIRED_COLUMNS.items():
        table = pq.read_table(os.path.join(sf0001, f"{name}.parquet")).to_pandas()
        valid = table[required].notna().all(axis=1)
        assert got[name] == (len(table), int(valid.sum()), int((~valid).sum()))
        clean = spark.read.parquet(f"{out}/clean/{name}")
        bad = spark.read.parquet(f"{out}/quarantine/{name}")
        assert clean.count() == int(valid.sum())
        assert {r.source_table for r in bad.select("source_table").distinct().collect()} <= {name}
        assert clean.schema == spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).schema
