"""Tests for shop table readers, the table store and scratch storage."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, isnull

from basketrec import Shop, SourceError, TableStore, map_order_tables
from basketrec.sources.scratch import IterationState, materialize, scratch_scope
from basketrec.sources.table_store import IDS_PER_PARTITION
from tests.made_up_shop import make_arrow_table, make_dataframe
from tests.support import collect_sorted_rows


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_error_reports_missing_or_unreadable_table(spark, tmp_path):
    with pytest.raises(SourceError, match="train_lines"):
        Shop(spark, tmp_path).table("train_lines")
    with pytest.raises(SourceError, match="page_views"):
        Shop(spark, tmp_path).stream("page_views")
    # Dummy content that is not valid Parquet.
    (tmp_path / "products.parquet").write_text("not a table at all")
    with pytest.raises(SourceError, match="products"):
        Shop(spark, tmp_path).table("products")


def test_error_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    table = pa.table({"link_id": ["1"], "item_id": [1], "rec_id": [2]})
    pq.write_table(table, tmp_path / "curated_links.parquet")
    with pytest.raises(
        SourceError, match="link_id is string, not bigint; column slot is missing"
    ):
        Shop(spark, tmp_path).table("curated_links")


def test_stream_accepts_empty_source_but_rejects_invalid_schema(spark, tmp_path):
    (tmp_path / "page_views.parquet").mkdir()
    assert Shop(spark, tmp_path).stream("page_views").isStreaming
    pq.write_table(
        pa.table({"view_id": [1]}), tmp_path / "page_views.parquet" / "first.parquet"
    )
    with pytest.raises(SourceError, match="visitor is missing"):
        Shop(spark, tmp_path).stream("page_views")


def test_narrower_types_and_extra_columns_are_accepted(spark, tmp_path):
    table = make_arrow_table("curated_links", [(1, 2, 3, 4)])
    table = table.set_column(0, "link_id", pa.array([1], pa.int32())).append_column(
        "note", [["x"]]
    )
    pq.write_table(table, tmp_path / "curated_links.parquet")
    links = Shop(spark, tmp_path).table("curated_links")
    assert dict(links.dtypes)["link_id"] == "bigint"
    assert collect_sorted_rows(links) == [(1, 2, 3, 4)]


def test_mapping_reports_unmapped_and_missing_columns(spark):
    source_df = make_dataframe(spark, [], "nr long, sku long, state string")
    header_map = {"order_id": "nr", "status": "state"}
    line_map = {"order_id": "nr", "product_id": "sku"}
    with pytest.raises(SourceError, match="product_qty is not mapped"):
        map_order_tables(source_df, source_df, line_map, header_map, "paid")
    with pytest.raises(SourceError, match="no column units"):
        map_order_tables(
            source_df,
            source_df,
            line_map | {"product_qty": "units"},
            header_map,
            "paid",
        )


def test_failed_transaction_rolls_back(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace("a", spark.range(2))
    with pytest.raises(RuntimeError), store.transaction() as txn:
        txn.replace_all({"a": spark.range(5), "b": spark.range(5)})
        assert txn.read("a").count() == 5
        raise RuntimeError("stopped")
    assert store.read("a").count() == 2
    assert "b" not in store.snapshot()


def test_reads_have_snapshot_isolation(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    old_df = store.replace("a", spark.range(2))
    store.replace("a", old_df.union(old_df))
    assert (old_df.count(), store.read("a").count()) == (2, 4)
    assert len(store.snapshot().folders()) == 1


def test_second_concurrent_commit_fails(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with pytest.raises(FileExistsError), store.transaction() as txn:
        txn.notes["writer"] = "slow"
        store.replace("a", spark.range(1))
    assert store.snapshot().notes == {}


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    schema = "id long, value long"

    def upsert(df):
        with store.transaction() as txn:
            txn.upsert("a", df, ["id"], deleted=isnull("value"))
        return set(store.snapshot().folders())

    initial_dirs = upsert(
        spark.range(3 * IDS_PER_PARTITION).withColumn("value", col("id"))
    )
    upsert(make_dataframe(spark, [(0, None), (1, None), (2, 20), (-1, 5)], schema))
    updated_dirs = upsert(
        make_dataframe(spark, [(1, 10), (-1, None), (-2, None)], schema)
    )
    assert (len(initial_dirs), len(updated_dirs), len(initial_dirs & updated_dirs)) == (
        3,
        3,
        2,
    )
    assert collect_sorted_rows(store.read("a").where("id < 4")) == [
        (1, 10),
        (2, 20),
        (3, 3),
    ]

    remaining_df = spark.range(4, 4 * IDS_PER_PARTITION)
    assert (
        len(upsert(remaining_df.withColumn("value", expr("IF(id = 4, -id, NULL)"))))
        == 1
    )
    assert collect_sorted_rows(store.read("a")) == [(1, 10), (2, 20), (3, 3), (4, -4)]


def test_store_deletes_superseded_versions_from_current_run_only(spark, tmp_path):
    previous_run_files = get_input_files(
        TableStore(spark, tmp_path).replace("a", spark.range(1))
    )
    store = TableStore(spark, tmp_path, kept_versions=1)
    other_table_files = get_input_files(store.replace("b", spark.range(1)))
    versions = [
        get_input_files(store.replace("a", spark.range(n))) for n in range(1, 5)
    ]
    assert [paths[0].exists() for paths in versions] == [False, False, True, True]
    assert all(path.exists() for path in previous_run_files + other_table_files)


def test_scratch_files_use_checkpoint_dir_and_are_cleaned_up(spark):
    retained_df = materialize(spark.range(3))
    with scratch_scope():
        state = IterationState()
        first_files = get_input_files(state.advance(retained_df))
        second_files = get_input_files(state.advance(retained_df))
        assert not any(path.exists() for path in first_files)
        assert all(path.exists() for path in second_files)
    assert not any(path.exists() for path in second_files)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.exists() and path.is_relative_to(checkpoint_dir)
        for path in get_input_files(retained_df)
    )
