"""Frequently-bought-together recommendations from order data, built on Spark."""

from basketrec.functions.scores import builtin_models, custom_model
from basketrec.operators.counts import order_stats
from basketrec.operators.ranking import rank_lists
from basketrec.plans.evaluation import evaluate
from basketrec.plans.refresh import Refresh, RefreshSettings
from basketrec.session import build_session, prepare
from basketrec.sources.model_store import MissingModelError, ModelStore
from basketrec.sources.schemas import SourceError
from basketrec.sources.shop import OrderTables, Shop, map_order_tables
from basketrec.sources.table_store import TableStore

__all__ = [
    "MissingModelError",
    "ModelStore",
    "OrderTables",
    "Refresh",
    "RefreshSettings",
    "Shop",
    "SourceError",
    "TableStore",
    "build_session",
    "builtin_models",
    "custom_model",
    "evaluate",
    "map_order_tables",
    "order_stats",
    "prepare",
    "rank_lists",
]
