"""Default hyperparameters and search spaces, with optional caps for shorter runs."""

import datetime as dt
from dataclasses import dataclass, replace
from typing import TypeVar

from patronage.domain import DEFAULT_AS_OF, DEFAULT_SEED
from patronage.models.boosting import BoostedClassifier, BoostedRegressor
from patronage.models.linear import LeastSquares
from patronage.models.search import Bounds
from patronage.models.trees import RandomForest, TreeLearner

Trees = TypeVar("Trees", bound=TreeLearner)

LOYALTY_BOOSTER = BoostedRegressor(
    rounds=10_000,
    patience=200,
    learning_rate=0.01,
    max_depth=7,
    min_leaf=42,
    feature_share=0.567,
)
LOW_RISK_BOOSTER = BoostedRegressor(
    rounds=993, patience=200, max_depth=8, min_leaf=141, feature_share=0.72
)
RARE_CLASSIFIER = BoostedClassifier(
    rounds=747, learning_rate=0.01, max_depth=9, min_leaf=15, feature_share=0.72
)

CLASSIFIER = "classifier"
LOW_RISK = "low_risk"
STACK = "stack"
BOOSTERS = {
    CLASSIFIER: RARE_CLASSIFIER,
    LOW_RISK: LOW_RISK_BOOSTER,
    STACK: LOYALTY_BOOSTER,
}

BASELINE_RIDGE = LeastSquares(penalty=0.0001)
BASELINE_FOREST = RandomForest(trees=500, max_depth=10, min_split=8)
BASELINE_BOOSTER = BoostedRegressor(
    rounds=2_500, learning_rate=0.0001, max_depth=8, feature_share=0.6
)

RIDGE_EXPONENTS = tuple(range(-6, 6))

SEARCH_LEARNING_RATE = 0.01
RANDOM_TRIALS = 10
FOREST_GRID = {
    "trees": (10, 50, 100, 150, 250, 500),
    "max_depth": (2, 4, 6, 8, 10),
    "min_split": (2, 4, 6, 8, 10),
}
BOOSTER_GRID = {
    "rounds": (100, 500, 1000, 1500, 2000, 2500, 3000),
    "max_depth": (4, 6, 8, 10),
    "learning_rate": (0.0001, 0.001, 0.1),
    "feature_share": (0.1, 0.4, 0.6, 0.8, 1.0),
}


@dataclass(frozen=True)
class SearchSpace:
    """A base learner, its hyperparameter bounds and the number of guided trials for a Bayesian search."""

    learner: TreeLearner
    bounds: Bounds
    guided_trials: int


FOREST_SPACE = SearchSpace(
    RandomForest(trees=750, max_depth=10),
    {
        "trees": (10, 750),
        "max_depth": (4, 10),
        "min_leaf": (10, 150),
        "feature_share": (0.7, 0.99),
        "row_share": (0.7, 0.99),
    },
    guided_trials=30,
)
RARE_CLASSIFIER_SPACE = SearchSpace(
    BoostedClassifier(
        rounds=750, max_depth=10, learning_rate=SEARCH_LEARNING_RATE, balanced=True
    ),
    {
        "rounds": (10, 750),
        "max_depth": (4, 10),
        "min_leaf": (10, 200),
        "feature_share": (0.01, 1.0),
        "row_share": (0.01, 1.0),
    },
    guided_trials=30,
)
LOW_RISK_SPACE = SearchSpace(
    BoostedRegressor(rounds=1000, max_depth=10, learning_rate=SEARCH_LEARNING_RATE),
    {
        "rounds": (10, 1000),
        "max_depth": (4, 10),
        "min_leaf": (10, 150),
        "feature_share": (0.7, 1.0),
        "row_share": (0.7, 1.0),
    },
    guided_trials=20,
)

_SPLIT_GAIN_BOUNDS = {"min_split_gain": (0.0, 0.05)}
_BOOSTED_FOREST_BOUNDS = {
    name.replace("trees", "rounds"): bounds
    for name, bounds in FOREST_SPACE.bounds.items()
}
# Search spaces whose best hyperparameters are used directly for training.
TUNING_SPACES = {
    CLASSIFIER: SearchSpace(
        replace(RARE_CLASSIFIER_SPACE.learner, balanced=False),
        RARE_CLASSIFIER_SPACE.bounds | _SPLIT_GAIN_BOUNDS,
        RARE_CLASSIFIER_SPACE.guided_trials,
    ),
    LOW_RISK: replace(
        LOW_RISK_SPACE, bounds=LOW_RISK_SPACE.bounds | _SPLIT_GAIN_BOUNDS
    ),
    STACK: replace(
        FOREST_SPACE,
        learner=LOW_RISK_SPACE.learner,
        bounds=_BOOSTED_FOREST_BOUNDS | _SPLIT_GAIN_BOUNDS,
    ),
}


def _apply_cap(value: int, cap: int | None) -> int:
    return value if cap is None else min(value, cap)


@dataclass(frozen=True)
class Settings:
    """Settings shared by all model jobs. Each ``max_*`` field only caps a count and is unset by default.

    ``max_search_rounds`` caps the boosting rounds that Bayesian searches try. ``tuned`` is a directory containing
    the best hyperparameters from those searches, which override the presets.
    """

    as_of: dt.date = DEFAULT_AS_OF
    seed: int = DEFAULT_SEED
    max_rounds: int | None = None
    max_trees: int | None = None
    max_search_rounds: int | None = None
    max_random_trials: int | None = None
    max_guided_trials: int | None = None
    tuned: str | None = None

    @property
    def random_trials(self) -> int:
        return _apply_cap(RANDOM_TRIALS, self.max_random_trials)

    def sized(self, learner: Trees) -> Trees:
        """Return a copy of the learner with the configured seed and its number of trees or rounds capped."""
        if isinstance(learner, RandomForest):
            return replace(
                learner, seed=self.seed, trees=_apply_cap(learner.trees, self.max_trees)
            )
        return replace(
            learner, seed=self.seed, rounds=_apply_cap(learner.rounds, self.max_rounds)
        )

    def sized_space(self, space: SearchSpace) -> SearchSpace:
        """Apply the seed and caps to a search space. Raises ``ValueError`` if a capped range is too narrow to search."""
        caps = {"trees": self.max_trees, "rounds": self.max_search_rounds}
        bounds = {
            name: (low, _apply_cap(high, caps.get(name)))
            for name, (low, high) in space.bounds.items()
        }
        for name in caps.keys() & bounds.keys():
            if bounds[name][1] < bounds[name][0] + 2:
                raise ValueError(
                    f"to search the {name}, their ceiling must be at least {bounds[name][0] + 2}"
                )
        num_trials = _apply_cap(space.guided_trials, self.max_guided_trials)
        return SearchSpace(replace(space.learner, seed=self.seed), bounds, num_trials)


DEFAULT_MODEL_SETTINGS = Settings()
