"""Default settings shared by all jobs, and validation of caller-supplied parameters."""

from __future__ import annotations

# Order statuses for paid orders and abandoned carts.
PAID_STATUS = "wc-processing"
CART_STATUSES = ("wc-pending", "wc-checkout-draft")

# Timestamp of the training snapshot, in the shop's local time. Later lines are a true holdout.
CUTOFF = "2026-02-06 11:22:08"

# Built-in models, in order of preference for breaking ties.
MODEL_NAMES = ("co", "cos", "gc", "lift", "pmi", "hybrid")
DEFAULT_MODEL = "co"

# Model parameters: list length, cosine asymmetry, hybrid weight, score threshold, smoothing term.
LIST_LENGTH = 5
ALPHA = 0.95
LAM = 0.8
MIN_SCORE = 0.1
EPS = 1e-9

# The table read by the storefront, and the sentinel item id for the cold-start list.
SERVING_TABLE = "recommendations"
COLD_START_ID = -1


def validate_list_length(k: int) -> None:
    """Raise ``ValueError`` unless ``k`` is a positive integer."""
    if isinstance(k, bool) or not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a whole number of at least 1, got {k!r}")


def validate_fraction(name: str, value: float) -> None:
    """Raise ``ValueError`` if ``value`` is NaN or outside [0, 1]."""
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, got {value!r}")
