"""The similarity models, each a formula over the counts of one pair of items.

A formula is a Column or a SQL expression over these double columns:

==============  ===========================================
``co_count``    baskets holding both the seed and candidate
``seed_freq``   baskets holding the seed
``rec_freq``    baskets holding the candidate
``n_baskets``   all baskets
``max_freq``    baskets holding the best seller
==============  ===========================================
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, nanvl

from basketrec.settings import ALPHA, EPS, LAM, MODEL_NAMES, validate_fraction

Formula = Column | str


@dataclass(frozen=True, eq=False)
class Score:
    """A score for every ordered pair of items.

    Attributes:
        together: The formula for items that share a basket. Other things being equal, it must
            not fall as ``co_count`` rises.
        apart: The formula for items that share none. It cannot use ``co_count`` or ``seed_freq``,
            so one value per candidate stands for nearly the whole item-by-item grid.
        may_sink: Whether ``together`` can be below the same candidate's ``apart``. Ranking then
            needs one more pass over the pairs.
        is_count_only: Whether ``together`` uses no column but ``co_count``. Ranking then spares the
            pairs their joins with the items.
    """

    together: Formula
    apart: Formula = "0D"
    may_sink: bool = False
    is_count_only: bool = False


@dataclass(frozen=True, eq=False)
class Model:
    """A named recommender: ``ranking`` orders its lists, ``stored`` decides what is served."""

    name: str
    ranking: Score
    stored: Score

    def __post_init__(self) -> None:
        if not re.fullmatch(r"(?!(item_id|rec_id|model)$)[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"a model's name must be usable as a column name, got {self.name!r}"
            )

    @property
    def is_count_only(self) -> bool:
        """Whether both scores of a co-bought pair follow from its ``co_count`` alone."""
        return self.ranking.is_count_only and self.stored.is_count_only

    def served_by_ranking_score(self) -> Model:
        """The same model, storing and serving the score that ranked its lists."""
        return replace(self, stored=self.ranking)


def as_column(formula: Formula) -> Column:
    """The formula as a double Column."""
    return (expr(formula) if isinstance(formula, str) else formula).cast("double")


@cache
def cooccurrence() -> Model:
    """The number of baskets that hold both items."""
    score = Score("co_count", is_count_only=True)
    return Model("co", score, score)


def cosine(eps: float = EPS) -> Model:
    """The cosine between the two items' basket vectors."""
    e = _double_literal(eps)
    score = Score(f"co_count / sqrt(seed_freq + {e}) / sqrt(rec_freq + {e})")
    return Model("cos", score, score)


def generalized_cosine(alpha: float = ALPHA, eps: float = EPS) -> Model:
    """An asymmetric cosine, from plain cosine (``alpha`` 0.5) to confidence (``alpha`` 1).

    The stored score is symmetric instead, with ``alpha`` on both sides, and so is much smaller.
    """
    validate_fraction("alpha", alpha)
    return Model(
        "gc",
        Score(_smoothed_cosine_sql(alpha, 1 - alpha, eps)),
        Score(_smoothed_cosine_sql(alpha, alpha, eps)),
    )


def lift(eps: float = EPS) -> Model:
    """Observed co-purchases over those expected by chance."""
    score = Score(
        f"(co_count * n_baskets) / (seed_freq * rec_freq + {_double_literal(eps)})"
    )
    return Model("lift", score, score)


def pmi(eps: float = EPS) -> Model:
    """Pointwise mutual information. It ranks below 0 under chance and is stored clipped at 0."""
    e = _double_literal(eps)
    expected = f"(seed_freq / n_baskets) * (rec_freq / n_baskets) + {e}"
    information = f"ln((co_count / n_baskets + {e}) / ({expected}))"
    return Model(
        "pmi", Score(information, may_sink=True), Score(f"greatest({information}, 0D)")
    )


def hybrid(alpha: float = ALPHA, lam: float = LAM, eps: float = EPS) -> Model:
    """``lam`` parts generalized cosine, the rest the candidate's sales against the best seller."""
    validate_fraction("lam", lam)
    similarity = generalized_cosine(alpha, eps)

    def blend(score: Score, popularity: str) -> Score:
        bonus = f"{_double_literal(1 - lam)} * ({popularity})"
        return Score(
            f"{_double_literal(lam)} * ({score.together}) + {bonus}", apart=bonus
        )

    return Model(
        "hybrid",
        blend(similarity.ranking, "rec_freq / max_freq"),
        blend(similarity.stored, f"rec_freq / (max_freq + {_double_literal(eps)})"),
    )


def custom_model(name: str, together: Formula, apart: Formula = "0D") -> Model:
    """A model from the caller's own formulas (see :class:`Score`). Null and NaN count as 0."""

    def defined(formula: Formula) -> Column:
        return coalesce(nanvl(as_column(formula), lit(0.0)), lit(0.0))

    score = Score(defined(together), defined(apart), may_sink=True)
    return Model(name, score, score)


def builtin_models(
    names: Iterable[str] = MODEL_NAMES,
    alpha: float = ALPHA,
    lam: float = LAM,
    eps: float = EPS,
) -> list[Model]:
    """The built-in models of the given names, with ``eps`` as their smoothing constant."""
    if not 0 <= eps < math.inf:
        raise ValueError(f"eps must be finite and not negative, got {eps!r}")
    plain = cooccurrence(), cosine(eps), lift(eps), pmi(eps)
    tuned = generalized_cosine(alpha, eps), hybrid(alpha, lam, eps)
    by_name = {model.name: model for model in (*plain, *tuned)}
    names = list(dict.fromkeys(names))
    unknown = [name for name in names if name not in by_name]
    if unknown:
        raise ValueError(
            f"unknown model {', '.join(unknown)}; choose from {', '.join(by_name)}"
        )
    return [by_name[name] for name in names]


def _smoothed_cosine_sql(seed_power: float, rec_power: float, eps: float) -> str:
    e = _double_literal(eps)
    return (
        f"co_count / pow(seed_freq + {e}, {_double_literal(seed_power)})"
        f" / pow(rec_freq + {e}, {_double_literal(rec_power)})"
    )


def _double_literal(value: float) -> str:
    """A SQL literal of exactly this double; without the suffix it would be read as a decimal."""
    return f"{float(value)!r}D"
