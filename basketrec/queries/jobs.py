"""End-to-end jobs for training, evaluation, export, publishing and refresh."""

from __future__ import annotations

from dataclasses import astuple, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from basketrec.functions.scores import (
    builtin_models,
    cooccurrence,
    cosine,
    generalized_cosine,
)
from basketrec.operators.changes import apply_changes
from basketrec.operators.counts import order_stats
from basketrec.operators.ranking import select_rec_ids, explode_lists
from basketrec.plans.evaluation import Holdout, select_best_model
from basketrec.plans.publishing import (
    export_script,
    fresh_serving_rows,
    publish,
    publish_if_sound,
)
from basketrec.plans.refresh import Refresh, RefreshSettings
from basketrec.plans.training import fit, train
from basketrec.session import run_concurrently
from basketrec.settings import DEFAULT_MODEL, SERVING_TABLE
from basketrec.sources.model_store import ModelStore
from basketrec.sources.scratch import materialize, new_output_path
from basketrec.sources.shop import OrderTables, Shop, map_order_tables, read_table
from basketrec.sources.sql_script import read_script
from basketrec.sources.table_store import TableStore


def train_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save all six models, report their coverage, and return the saved lists."""
    store = ModelStore(spark, new_output_path(spark, "models"))
    train(Shop(spark, folder).train, store)
    return explode_lists(store.load().lists, "model")


def training_report(spark: SparkSession, folder: str) -> DataFrame:
    """Train cos, pmi and hybrid with smoothing constant 1e-6 and summarize the saved models."""
    store = ModelStore(spark, new_output_path(spark, "models"))
    model_names = ["cos", "pmi", "hybrid"]
    report = train(Shop(spark, folder).train, store, names=model_names, eps=1e-6)
    entries = store.load(model_names).lists.selectExpr("model", "inline(entries)")
    mean_scores = entries.groupBy("model").agg(
        avg("score").alias("mean_score"), avg("stored_score").alias("mean_stored_score")
    )
    seed_counts = spark.createDataFrame(
        list(report.n_seeds.items()), "model string, n_seeds long"
    )
    return seed_counts.join(mean_scores, "model", "left").withColumns(
        {
            "n_lines": lit(report.n_order_lines).cast("long"),
            "n_items": lit(report.n_items).cast("long"),
            "percent_without": lit(report.percent_without).cast("double"),
            "example_ids": lit(report.examples_without).cast("array<long>"),
        }
    )


def retrain_one_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return all saved lists after retraining only hybrid with k=3, alpha=1 and lambda=0.7."""
    orders = Shop(spark, folder).train
    store = ModelStore(spark, new_output_path(spark, "models"))
    fit(orders, store, builtin_models())
    fit(orders, store, builtin_models(["hybrid"], alpha=1, lam=0.7), k=3)
    return explode_lists(store.load().lists, "model")


def save_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Save all six models and read their lists back as one array of IDs per seed item."""
    store = ModelStore(spark, new_output_path(spark, "models"))
    return select_rec_ids(fit(Shop(spark, folder).train, store, builtin_models()).lists)


def save_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Save all six models and read back each item's background score and score mass."""
    store = ModelStore(spark, new_output_path(spark, "models"))
    return fit(Shop(spark, folder).train, store, builtin_models()).scores.catalog.drop(
        "kind"
    )


def load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save gc and a variant under separate names, then load only the variant."""
    store = ModelStore(spark, new_output_path(spark, "models"))
    variant = replace(generalized_cosine(alpha=0.75), name="gc_mild")
    fit(Shop(spark, folder).train, store, [generalized_cosine(), variant])
    return explode_lists(store.load("gc-mild").lists, "model")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Compute four ranking metrics per model, on all test orders and on those since the cutoff."""
    shop = Shop(spark, folder)
    store = ModelStore(spark, new_output_path(spark, "models"))
    models, holdout = run_concurrently(
        spark,
        lambda: fit(shop.train, store, builtin_models()),
        lambda: Holdout.of(shop.test),
    )
    return holdout.evaluate(models).metrics


def export_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Write the co-occurrence model as a SQL load script, and return the rows in the script."""
    return _export_and_read_rows(spark, Shop(spark, folder).train)


def serving_from_mapped_source(spark: SparkSession, folder: str) -> DataFrame:
    """Map ``lineitem`` and ``orders`` to the expected schema, then train and export."""
    shop = Shop(spark, folder)
    orders = map_order_tables(
        read_table(spark, shop.path("lineitem")),
        read_table(spark, shop.path("orders")),
        {
            "order_id": "l_orderkey",
            "product_id": "l_partkey",
            "product_qty": "l_quantity",
        },
        {"order_id": "o_orderkey", "status": "o_orderstatus"},
        paid_status="P",
    )
    return _export_and_read_rows(spark, orders)


def publish_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the co-occurrence model, overwrite it with cosine, and return the serving table."""
    root = new_output_path(spark, "publishing")
    model_store = ModelStore(spark, f"{root}/models")
    table_store = TableStore(spark, f"{root}/tables")
    for model_name in fit(
        Shop(spark, folder).train, model_store, [cooccurrence(), cosine()]
    ).names:
        publish(model_store, table_store, model_name, score_type="float")
    return table_store.read(SERVING_TABLE)


def guarded_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Try to publish three candidate tables in sequence and report which passed validation.

    The candidates are built from the curated links, the orders with change logs applied, and the
    recent orders.
    """
    shop = Shop(spark, folder)
    table_store = TableStore(spark, new_output_path(spark, "tables"))
    merged_orders = apply_changes(
        shop.train, shop.table("line_changes"), shop.table("header_changes")
    )

    def build_serving_rows(orders: OrderTables) -> DataFrame:
        return materialize(fresh_serving_rows(order_stats(orders), cooccurrence()))

    sources = shop.train, merged_orders, shop.test
    live, merged, recent = run_concurrently(
        spark, *(partial(build_serving_rows, orders) for orders in sources)
    )
    curated = shop.table("curated_links").selectExpr(
        "item_id",
        "rec_id AS recommended_id",
        "slot AS rank_item",
        "double(NULL) AS score",
    )
    table_store.replace(SERVING_TABLE, live)
    attempts = []
    for name, candidate in {
        "curated": curated,
        "merged": merged,
        "recent": recent,
    }.items():
        *validation_metrics, failed_checks = astuple(
            publish_if_sound(candidate, table_store)
        )
        attempts.append(
            (
                name,
                *validation_metrics,
                not failed_checks,
                table_store.read(SERVING_TABLE).count(),
            )
        )
    return spark.createDataFrame(
        attempts,
        """candidate string, n_lists long, n_bad_lists long, has_fallback boolean, n_lost long,
           accepted boolean, n_live_rows long""",
    )


def refresh_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and publish the model with the best MAP since the cutoff; return its rows."""
    shop = Shop(spark, folder)
    refresh = Refresh(shop.train, shop.test, new_output_path(spark, "refresh"), "first")
    refresh.run(deliver=["table"])
    best_model, map_at_k = select_best_model(refresh.metrics())
    return refresh.tables.read(SERVING_TABLE).select(
        lit(best_model).alias("model"),
        "*",
        lit(map_at_k).cast("double").alias("map_at_k"),
    )


def resume_stopped_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a refresh between writing lists and scores, resume it, and return output counts."""
    shop = Shop(spark, folder)
    root = new_output_path(spark, "refresh")
    settings = RefreshSettings(model=DEFAULT_MODEL)
    Refresh(shop.train, shop.test, root, "first", settings).run(
        ["script"], stop_after="lists"
    )
    resumed = Refresh(shop.train, shop.test, root, "first", settings)
    resumed.run(["script"])

    stored_models = resumed.models.load()
    outputs = [
        stored_models.lists.selectExpr(
            "model", "1 AS n_seeds", "size(entries) AS n_list_rows"
        ),
        stored_models.scores.catalog.selectExpr("model", "1 AS n_catalog_items"),
        resumed.metrics().where("slice = 'all'").select("model", "n_cases"),
        read_script(spark, resumed.script()).select(
            lit(settings.model).alias("model"), lit(1).alias("n_exported_rows")
        ),
    ]
    counts = outputs[0]
    for output in outputs[1:]:
        counts = counts.unionByName(output, allowMissingColumns=True)
    sum_exprs = [F.sum(name).alias(name) for name in counts.drop("model").columns]
    return counts.fillna(0).groupBy("model").agg(*sum_exprs)


def _export_and_read_rows(spark: SparkSession, orders: OrderTables) -> DataFrame:
    root = new_output_path(spark, "export")
    store = ModelStore(spark, f"{root}/models")
    fit(orders, store, builtin_models([DEFAULT_MODEL]))
    return read_script(spark, export_script(store, f"{root}/scripts"))
